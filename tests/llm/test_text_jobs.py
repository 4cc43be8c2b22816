"""Text jobs against plain-Python versions of their rules, over whole table sets."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tidymart.llm import queries, token_shards
from tidymart.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, tables_root):
    return f"{tables_root}/{request.param}"


def rows(spark, data_dir, name):
    return read_table(spark, data_dir, name).collect()


def by_id(found):
    out = {row[0]: row for row in found}
    assert len(out) == len(found)
    return out


def test_benchmark_contamination(spark, data_dir):
    windows = defaultdict(set)
    for item in rows(spark, data_dir, "benchmark"):
        found = words(item.text)
        for at in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[at:at + 13])].add(str(item.item_id))
    lengths = {len(w) for w in windows}
    got = by_id(queries.benchmark_contamination(spark, data_dir).collect())
    for doc in rows(spark, data_dir, "documents"):
        found, hit, items = words(doc.text), set(), set()
        for size in lengths:
            for at in range(len(found) - size + 1):
                if ids := windows.get(tuple(found[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= ids
        assert tuple(got[doc.doc_id]) == (doc.doc_id, len(found), len(hit), len(items), digest(",".join(sorted(items))),
                                          len(hit) > 0 and 20 * len(hit) >= len(found))


def test_document_fingerprints(spark, data_dir):
    prints = {}
    for doc in rows(spark, data_dir, "documents"):
        found = re.findall(r"[^\x20\x09-\x0D]+", (doc.text or "").translate(LOWER))
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    distinct = sorted(set(prints.values()))
    group = {p: p for p in distinct}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for n, a in enumerate(distinct):
        for b in distinct[n + 1:]:
            if (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    least = {}
    for doc_id, p in prints.items():
        least[root(p)] = min(doc_id, least.get(root(p), doc_id))
    expected = {(doc_id, f"{p:016x}", least[root(p)]) for doc_id, p in prints.items()}
    got = queries.document_fingerprints(spark, data_dir).collect()
    assert len(got) == len(prints) and set(map(tuple, got)) == expected


def test_license_phrases(spark, data_dir):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    got = by_id(queries.license_labels(spark, data_dir).collect())
    for doc in rows(spark, data_dir, "documents"):
        found = words(doc.text)
        places = [(at, label) for label, phrase in phrases.items() for at in range(len(found)) if found[at:at + len(phrase)] == phrase]
        row, starts, labels = got[doc.doc_id], [p[0] for p in places], sorted({p[1] for p in places})
        assert tuple(row)[1:6] == (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_quality_scores(spark, tables_root):
    data_dir = f"{tables_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in rows(spark, data_dir, "labels")}
    got = by_id(queries.quality_scores(spark, data_dir).collect())
    assert len(got) == read_table(spark, data_dir, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got.values())
    unseen = [(r.score, labels[r.doc_id], r.predicted) for r in got.values() if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, q, _ in unseen if q == label] for label in (1, 0))
    ranked = np.mean([np.mean(np.array(good) > b) + np.mean(np.array(good) == b) / 2 for b in bad])
    right = np.mean([q == p for _, q, p in unseen])
    assert ranked > 0.95 and right > 0.95


def test_secret_spans(spark, data_dir):
    kinds = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
              lambda m: len(m[2]) >= 8),
             ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    got = by_id(queries.secret_spans(spark, data_dir).collect())
    for doc in rows(spark, data_dir, "documents"):
        found = sorted((m.start(), n, m.end()) for n, (_, pattern, good) in enumerate(kinds) for m in pattern.finditer(doc.text or "") if good(m))
        listed = [f"{kinds[n][0]}:{start}:{end}" for start, n, end in found]
        row = got[doc.doc_id]
        assert tuple(row)[1:5] == (*(sum(f[1] == n for f in found) for n in range(3)), digest(",".join(listed)))
        assert set(listed) <= set(row.spans.split(","))


def test_packed_pieces(spark, data_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(queries.tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_pieces(spark, data_dir).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc in rows(spark, data_dir, "documents"):
        ids, at = plain.encode(doc.text or "", add_special_tokens=False).ids + [0], 0
        for piece in sorted(pieces[doc.doc_id], key=lambda r: r.start):
            content = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(content))
            at += piece.length
        assert at == len(ids)
    filled = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        filled.append(at)
    assert max(filled) <= 1024 and sum(filled) / len(filled) > 0.97 * 1024


def test_nearest_vectors(spark, data_dir):
    ids, vectors = [], []
    for row in rows(spark, data_dir, "embeddings"):
        if row.embedding is not None and all(x is not None and np.isfinite(x) for x in row.embedding):
            ids.append(row.vec_id)
            vectors.append([int(np.floor(256 * np.float64(x))) for x in row.embedding])
    scores = np.array(vectors, np.int64) @ np.array(vectors, np.int64).T
    expected = set()
    for n, query in enumerate(ids):
        if query % 50 == 0:
            best = sorted((-int(s), i) for s, i in zip(scores[n], ids) if i != query)[:5]
            expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = queries.nearest_vectors(spark, data_dir).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_article_texts(spark, tables_root):
    import html

    data_dir = f"{tables_root}/sf0.01"
    got = by_id(queries.article_texts(spark, data_dir).collect())
    for page in rows(spark, data_dir, "pages"):
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1].replace("<br>", " ")
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        text = "\n".join(b for b in blocks if b)
        assert (got[page.page_id].text, got[page.page_id].n_chars) == (text, len(text))


def test_training_shards_hold_every_token(spark, data_dir, scratch):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = token_shards.write_training_shards(docs, queries.tokenizer(), f"{scratch}/shards", key=1, length=256, shard_places=300)
    read = {r.slot: r for r in token_shards.read_training_shards(spark, f"{scratch}/shards", length=256).collect()}
    assert sorted(read) == list(range(len(read))) and len({r.shard for r in read.values()}) > 3
    assert {tuple(r) for r in index.collect()} == {tuple(r)[:-1] for r in read.values()}
    encoder = token_shards.load_tokenizer(queries.tokenizer())
    ids = {d.doc_id: encoder.encode_ordinary(d.text or "") + [0] for d in docs.collect()}
    assert sum(r.n_tokens for r in read.values()) == sum(map(len, ids.values()))
    for row in read.values():
        expected = ids[row.doc_id][row.start:row.start + row.n_tokens]
        assert expected and np.frombuffer(row.tokens, "<u2")[:len(expected)].tolist() == expected
    late = token_shards.read_training_shards(spark, f"{scratch}/shards", start=150, length=256)
    assert {r.slot for r in late.collect()} == {slot for slot in read if slot >= 150}


def test_pipeline_stages_keep_clean_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, after = docs.count(), stage(spark, docs, data_dir)
        assert after.columns == docs.columns
        assert 0.6 * before < after.count() <= before, name
    assert corpus_pipeline.run(spark, data_dir).count() > 0
