"""Find secrets in texts: fixed patterns, and values that would be hard to guess.

Assigned credentials, access keys and long hexadecimal strings are found by pattern. Beside these,
any value in a credential context (``pwd: ...``, ``private_key=...``) is judged by how many guesses an
informed attacker would need. A dynamic program over the value finds its cheapest segmentation into
known words, dates, repeats, keyboard walks and brute-force characters; the total is the guess cost in
powers of ten. Placeholders such as ``changeme`` or ``password123`` are cheap and stay; generated
passwords are expensive and are reported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from math import inf, log10

from pyspark.sql import Column

from tidymart.llm.texts import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")  # runs of 16 characters or more
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_ -]?key|(?:private|access|auth|master)[_ -]?key)"""
                     r"""["']?[ \t]*(?:=>|[:=])[ \t]*"""
                     # A value in quotes ends at the closing one, any other at the first mark that separates values.
                     r"""(?:"([^\s"]{8,})"|'([^\s']{8,})'|`([^\s`]{8,})`|["'`]?([^\s"'`<>,;]{8,}))""", re.I | re.A)
KINDS = ("assign", "access", "hex", "guess")

# Words that people and manuals put into passwords and placeholders, the most common first.
COMMON_WORDS = """password pass qwerty admin welcome changeme secret letmein dragon monkey master login user test root
guest hello sunshine princess football baseball shadow michael jordan superman batman trustno flower love money freedom
whatever computer internet summer winter spring autumn monday friday january march april june july august october december
example sample dummy default none null redacted placeholder your here value string token key api my the database server
system service account manager company office public private change temp temporary demo dev prod staging local""".split()
LONGEST_WORD = 20
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
WALK_START, WALK_STEP = log10(80), 0.1  # a walk begins on some key and in some direction; each step may end it
LEET = str.maketrans("013457@$!", "oieastasi")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01]))?|"
                  r"(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
STEPS = {pair for walk in WALKS for line in (walk, walk[::-1]) for pair in zip(line, line[1:])}


def vocabulary_words(tokenizer: str) -> list[str]:
    """The words of a byte-level BPE vocabulary, in the order in which it was learnt: the most common first.

    ``tokenizer`` is the content of its ``tokenizers`` JSON file.
    """
    tokens = json.loads(tokenizer)["model"]["vocab"]
    whole = (token[1:].lower() for token in sorted(tokens, key=tokens.__getitem__) if token.startswith("\u0120"))
    return [word for word in dict.fromkeys(whole) if 3 <= len(word) <= LONGEST_WORD and word.isascii() and word.isalpha()]


class Words:
    """What each word costs to guess, the common ones tried first, then ``more`` in their order."""

    def __init__(self, more: Iterable[str] = ()) -> None:
        self.costs = {word: log10(rank + 2) for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *more]))}
        self.starts = {word[:3] for word in self.costs}


COMMON = Words()


def brute_force(character: str) -> float:
    """Powers of ten to guess one character of its class."""
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def guess_cost(value: str, words: Words = COMMON) -> float:
    """The least cost, in powers of ten, of guessing ``value`` piece by piece.

    The time it takes grows with the length of the value and no faster: a keyboard walk is a state of its own,
    which every character goes on with or leaves.
    """
    plain = value.lower()
    plain = plain if len(plain) == len(value) else value  # a capital may have two small letters
    unleeted = plain.translate(LEET)
    repeats = {m.start(): m for m in REPEAT.finditer(value)}
    best, walk = [0.0] + [inf] * len(value), [inf] * (len(value) + 1)

    def offer(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost)

    for at, character in enumerate(value):
        offer(at, at + 1, brute_force(character))
        if at > 1 and (plain[at - 1], plain[at]) in STEPS:
            begun = best[at - 2] + WALK_START + 2 * WALK_STEP if (plain[at - 2], plain[at - 1]) in STEPS else inf
            walk[at + 1] = min(walk[at] + WALK_STEP, begun)
            best[at + 1] = min(best[at + 1], walk[at + 1])
        if plain[at:at + 3] in words.starts or unleeted[at:at + 3] in words.starts:
            for end in range(at + 3, min(at + LONGEST_WORD, len(value)) + 1):
                cost = min(words.costs.get(plain[at:end], inf), words.costs.get(unleeted[at:end], inf) + 0.3)
                if cost < inf:
                    offer(at, end, cost + (0 if value[at:end].islower() else 0.3))
        if found := DATE.match(value, at):
            offer(at, found.end(), log10(150) if len(found[0]) == 4 else log10(150 * 366))
        if found := repeats.get(at):
            times = (found.end() - at) // len(found[1])
            offer(at, found.end(), sum(map(brute_force, found[1])) + log10(times))
    return best[-1]


def find_secrets(text: str, least_cost: float, words: Words = COMMON) -> list[dict]:
    """The secrets of a text by start, then kind."""
    spans = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    known: dict[int, int] = {}  # where the secret that starts at a place ends
    for _, _, end, value in spans:
        known[value] = max(end, known.get(value, 0))
    for m in CONTEXT.finditer(text):
        value, end = m.span(m.lastindex)
        # A pattern may have found only the first part of a value; then the whole value is a secret.
        if known.get(value, 0) < end and (value in known or guess_cost(text[value:end], words) >= least_cost):
            spans.append((m.start(), 3, end, value))
    return [{"kind": KINDS[kind], "start": start, "end": end, "value_start": value} for start, kind, end, value in sorted(spans)]


def secrets(text: Column, least_cost: float = 10.0, words: Iterable[str] = ()) -> Column:
    """The secrets in ``text``: array of (``kind``, ``start``, ``end``, ``value_start``), ends exclusive.

    Positions count characters of the text; ``value_start`` is where the secret itself begins. Kinds:
    ``assign``, ``access`` and ``hex`` by pattern, and ``guess`` for other values in a credential context
    that take 10 ** ``least_cost`` guesses or more, or of which a pattern has found only the first part.
    ``words`` are words that guessing would try, the most common first, such as ``vocabulary_words``. A
    missing text has no secrets.
    """
    known = Words(words)
    return map_texts(text, "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>",
                     lambda: lambda values: (find_secrets(v.decode(), least_cost, known) if v else [] for v in values))


def redacted(content: str, least_cost: float, mark: str, words: Words = COMMON) -> str:
    """A text with ``mark`` in the place of every secret value that is hard to guess."""
    ends: dict[int, int] = {}
    for found in find_secrets(content, least_cost, words):
        ends[found["value_start"]] = max(found["end"], ends.get(found["value_start"], 0))
    out, done = [], 0
    for start, end in sorted(ends.items()):
        if start >= done and guess_cost(content[start:end], words) < least_cost:
            continue
        if start >= done:
            out += [content[done:start], mark]
        done = max(done, end)
    return "".join([*out, content[done:]])


def redact(text: Column, least_cost: float = 10.0, mark: str = "[secret]", words: Iterable[str] = ()) -> Column:
    """``text`` with the value of every secret replaced by ``mark``; all else stays as it is.

    Values that take less than 10 ** ``least_cost`` guesses stay, also where a pattern found them: they are
    plain words and placeholders, as in "the secret: patience". A missing text stays missing.
    """
    known = Words(words)
    return map_texts(text, "string", lambda: lambda values: (None if v is None else redacted(v.decode(), least_cost, mark, known) for v in values))
