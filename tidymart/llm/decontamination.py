"""Find passages of benchmark questions and answers inside training texts.

One Aho-Corasick automaton holds the normalised benchmark texts and each document is scanned
once. A passage is a run of ``window`` consecutive words of an item (a shorter item counts as a
whole). The automaton does not hold every window, which would repeat each word ``window`` times:
it holds each item cut into adjoining anchors of half a window, of which every window contains at
least one. An anchor found in a text is extended both ways along the item, and the run counts if
it reaches a whole window, so the result equals that of searching every window.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.llm.texts import WORD_PATTERN, map_texts, words

RESULT = ("n_words bigint, n_hit bigint, item_ids array<string>, "
          "spans array<struct<start: bigint, end: bigint>>")
TEXTS_TOGETHER = 64_000_000  # bytes of texts that are searched for one block of a large benchmark at a time


def build_automaton(items: list[tuple[str, list[str]]], window: int) -> ahocorasick.Automaton:
    """Automaton over the anchors of (item id, words); values list (item number, word offset)."""
    anchors: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        step = (min(window, len(item)) + 1) // 2
        for at in range(0, len(item) - step + 1, step):
            anchors.setdefault(f" {' '.join(item[at:at + step])} ", []).append((number, at))
    automaton = ahocorasick.Automaton()
    for anchor, places in anchors.items():
        automaton.add_word(anchor, (len(anchor), places))
    automaton.make_automaton()
    return automaton


def find_runs(automaton, items: list[tuple[str, list[str]]], window: int, text_words: list[str]):
    """Word ranges of a text that repeat a window of an item, and the numbers of those items."""
    joined = f" {' '.join(text_words)} "
    runs, found, reached = [], set(), {}
    word, seen = 0, 0  # the word that starts at the space `seen`
    for end, (length, places) in automaton.iter(joined):
        start = end - length + 1
        word += joined.count(" ", seen, start) if start >= seen else -joined.count(" ", start, seen)
        seen = start
        for number, at in places:
            if reached.get((number, word - at), -1) > word:
                continue  # inside a run that is already known
            item = items[number][1]
            low = high = 0
            while low < min(at, word) and item[at - low - 1] == text_words[word - low - 1]:
                low += 1
            while at + high < len(item) and word + high < len(text_words) and item[at + high] == text_words[word + high]:
                high += 1
            reached[number, word - at] = word + high
            if low + high >= min(window, len(item)):
                runs.append((word - low, word + high))
                found.add(number)
    return runs, found


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and adjoining ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _latin(text: bytes | None) -> list[str]:
    """Words with one character per UTF-8 byte, the form in which the automaton compares them."""
    return [w.decode("latin-1") for w in words(text)]


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> list[DataFrame]:
    """The benchmark in parts of about ``block_bytes`` of text, split by a hash of the row."""
    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"),
                            F.col(text_column).cast("string").alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // block_bytes) + 1
    return [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) for part in range(parts)]


def benchmark_passages(text: Column, benchmark: DataFrame, *, id_column: str = "item_id", text_column: str = "text",
                       window: int = 13, block_bytes: int = 4_000_000) -> Column:
    """A struct column with the benchmark passages found in ``text``.

    Fields: ``n_words``; ``n_hit``, the words inside a passage; ``item_ids``, the items found,
    sorted as text; ``spans``, the passages as character ranges of the original text. A missing
    or wordless text has no words and no hits; items without words are never found; repeated
    items count once per id, and an item without an id goes by the empty string.

    A benchmark of up to ``block_bytes`` of text is one automaton, built once per task. A larger
    one is split into blocks of that size. A task then gathers TEXTS_TOGETHER bytes of texts and
    searches them for one block after the other, so that it never holds more than one automaton and
    building them takes little time beside the search.
    """
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast([(row["item"], row["text"].encode()) for row in block.toLocalIterator()])
              for block in item_blocks(benchmark, id_column, text_column, block_bytes)]

    def load(block):
        items = [(item, found) for item, text in block.value if (found := _latin(text))]
        return items, build_automaton(items, window)

    def prepare():
        only = load(blocks[0]) if len(blocks) == 1 else None

        def scan(values):
            counts = [0] * len(values)
            runs: list[list] = [[] for _ in values]
            found: list[set] = [set() for _ in values]

            def search(items, automaton):
                for n, value in enumerate(values):
                    text_words = _latin(value)
                    counts[n] = len(text_words)
                    new_runs, numbers = find_runs(automaton, items, window, text_words) if items else ((), ())
                    runs[n] += new_runs
                    found[n].update(items[k][0] for k in numbers)

            for block in blocks:
                search(*(only or load(block)))
            for value, n_words, ranges, ids in zip(values, counts, map(merged, runs), found):
                spans = original_spans(value, ranges) if ranges else []
                yield n_words, sum(b - a for a, b in ranges), sorted(ids), spans

        return scan

    return map_texts(text, RESULT, prepare, together=TEXTS_TOGETHER if len(blocks) > 1 else 0)


def original_spans(value: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as character ranges of the text as it was before normalisation."""
    places = [m.span() for m in re.finditer(WORD_PATTERN, value.decode())]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges]
