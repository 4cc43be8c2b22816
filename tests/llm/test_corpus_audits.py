"""Repeated passages, whitened vectors and source vocabularies against plain-Python versions of their rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidymart.llm import repeated_passages, source_audit, whitening


def sentences(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(["sun", "Moon", "étoile", "rain,", "a", "of", "naïve-ish", "x" * 19]) for _ in range(n)) for _ in range(n)]


def expected_left(rows: list[tuple], window: int) -> list[tuple]:
    first: dict = {}
    split = [(i, [w for w in re.split("[ \t\n\v\f\r]+", t or "") if w]) for i, t in rows]
    for i, words in sorted((r for r in split if r[0] is not None), key=lambda r: r[0]):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), i)
    out = []
    for i, words in split:
        gone = {p for at in range(len(words) - window + 1) if i is not None and first[tuple(words[at:at + window])] < i for p in range(at, at + window)}
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [1, 3, 13, 20])
def test_repeated_passages_keep_their_first_place(spark, window):
    # Made-up texts: shared passages, near and exact copies, repeats within one text, and odd rows.
    some = sentences(3, 40)
    rows = [(n, f"{some[n]}\n{some[n % 7]}  {some[n + 1]}") for n in range(30)]
    rows += [(40 + n, rows[5][1]) for n in range(20)] + [(70, "a b " * 300), (71, "b a " * 300), (72, None), (73, ""), (74, "   \t"), (None, rows[5][1])]
    rows += [(80, some[39]), (80, some[39]), (81, "long " * 50_000)]
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], "doc_id int, text string, id int, marks string, n_words int")
    got = repeated_passages.without_repeats(docs, window_words=window).collect()
    assert sorted(map(tuple, got), key=str) == expected_left(rows, window)
    assert repeated_passages.without_repeats(docs.limit(0), window_words=window).count() == 0


def test_window_lengths_double():
    assert repeated_passages.levels(13) == [7, 13] and repeated_passages.levels(50) == [7, 13, 25, 50] and repeated_passages.levels(1) == [1]


def test_whitened_vectors_have_unit_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng, nan = np.random.default_rng(2), float("nan")
    points = rng.normal(0, 1, (200, 5)) @ rng.normal(0, 0.3, (5, 5))
    points[:70] = points[0]  # a third of all rows are equal
    rows = [(n % 190, p.tolist(), "x", 0) for n, p in enumerate(points)] + [(None, [0.5] * 3, "y", 1)]
    rows += [(500, None, "z", 2), (501, [nan] * 5, "z", 2), (502, [1.0, None, 0.0, 0.0, 0.0], "z", 2), (503, [float("inf")] * 5, "z", 2)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>, id string, n int")
    got = whitening.whiten(vectors, components=4).collect()
    whole = np.vstack([points, [[0.5, 0.5, 0.5, 0, 0]]])
    x = np.floor(whole * 1024).astype(int) + 100_000
    n, centred = len(x), x - x.mean(0)
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1]
    expected = centred @ directions[:, :4] / np.sqrt(variance[:4])
    ids = [r[0] for r in rows[:n]]
    deviations = [sum(int(n * v - s) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    assert len(got) == 4 * n and {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    for c in range(4):
        column = [r for r in got if r.component == c + 1]
        assert Counter((r.vec_id, int(r.deviation)) for r in column) == Counter(zip(ids, deviations))
        assert column[0].explained == pytest.approx(variance[c] / variance.sum())
        found = np.array(sorted(r.whitened for r in column))
        assert min(np.abs(found - np.sort(sign * expected[:, c])).max() for sign in (1, -1)) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(n, [1.0, 2.0]) for n in range(5)], "vec_id int, embedding array<float>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).columns == whitening.whiten(same).columns
    line = spark.createDataFrame([(n, [float(n), 2.0]) for n in range(5)], "vec_id int, embedding array<float>")
    assert {(r.component, r.explained) for r in whitening.whiten(line).collect()} == {(1, 1.0)}


def expected_divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        others = {s: c for (of, s), c in counts.items() if of == lang}
        shares = lambda c: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        p, whole = shares(counts[lang, source]), shares(sum(others.values(), Counter()))
        differ = lambda q, terms: sum((p[t] - q[t]) ** 2 // q[t] for t in terms)
        pairs = [(differ(shares(c), kept), s) for s, c in others.items() if s != source]
        stand_out = [(differ(whole, [t]), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", stand_out)):
            ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))
            out |= {(lang, source, part, item, value, n) for n, (value, item) in enumerate(ranked, 1) if part == "pair" or n <= top}
    return out


@pytest.mark.parametrize("slice_bytes", [1, 500, 1 << 20])
def test_sources_are_compared_over_their_whole_vocabulary(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(source_audit, "SLICE_BYTES", slice_bytes)
    # Made-up texts: terms that share their first 8 or 16 letters, texts that end within a term, and odd rows.
    stems = ["abcdefgh", "abcdefghi", "abcdefghabcdefgh", "abcdefghabcdefghz", "Abcdefgh", "été", "𝒳y", "z", "it"]
    rng = random.Random(4)
    rows = [("-".join(rng.choice(stems[n % 4:]) for _ in range(n)), ("en", "de")[n % 2], f"s{n % 5 if n < 40 else 0}") for n in range(60)]
    rows += [(None, "en", "silent"), ("", None, None), ("one two", "xx", "lonely"), ("1 2 3", None, "digits"), (" it" * 30_000, "de", "s1"), ("it", "de", None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    got = source_audit.source_divergence(docs, top_terms=3).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected_divergence(rows, 3, 3)
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bit_products(spark):
    cases = [(0, 1), (5, 7), (10 ** 14, 3 * 10 ** 14), (9 * 10 ** 13 + 1, 9 * 10 ** 13 + 2)]
    exact = [1 + 10 ** 9 * (a + 1) // b for a, b in cases]
    assert source_audit._shares(*np.array(cases).T).tolist() == exact
    assert [r[0] for r in spark.createDataFrame(cases, "a bigint, b bigint").selectExpr(source_audit.share("a", "b")).collect()] == exact
