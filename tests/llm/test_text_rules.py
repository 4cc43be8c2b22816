"""Text operators on small rows made up for the test: odd input, ties, repeats, empty tables."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidymart.llm import chat, decontamination, exact_search, html_text, license_scan, packing, queries, quality, secret_scan, simhash, token_shards
from tidymart.llm.license_texts import FULL_TEXTS

DOCS = "doc_id bigint, text string, length int, id string"  # extra columns share names with results
ODD = [(1, None, 1, "a"), (2, "", 2, "b"), (None, "no id here", 3, "c"), (3, "same words again", 4, None),
       (3, "same words again", 4, None), (4, " \t\n ", 5, "d"), (5, "x" * 50_000, 6, "e"), (6, "long text. " * 20_000, 7, "f")]


@pytest.fixture(params=[ODD, []], ids=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame(request.param, DOCS)


def test_operators_take_odd_and_empty_tables(spark, docs, scratch):
    rows = docs.count()
    items = spark.createDataFrame([(1, "same words again"), (None, "no id"), (2, None), (1, "same words again")], "item_id bigint, text string")
    found = docs.select("doc_id", decontamination.benchmark_passages(F.col("text"), items).alias("p")).select("doc_id", "p.*").collect()
    assert len(found) == rows
    assert [r.item_ids for r in found if r.n_hit] == [[""], ["1"], ["1"]][:rows]
    assert simhash.near_duplicates(docs).count() == rows
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == min(rows, 5)
    assert license_scan.license_scan(docs).count() == rows
    assert docs.select(secret_scan.secrets(F.col("text"))).count() == rows
    assert [r[0] for r in docs.select(secret_scan.redact(F.col("text"))).collect()] == [r.text for r in docs.collect()]
    assert docs.select(html_text.page_text(F.col("text"))).count() == rows
    packed = packing.pack(docs, queries.tokenizer()).collect()
    assert sum(r.start == 0 for r in packed) == rows
    shards = token_shards.write_training_shards(docs, queries.tokenizer(), f"{scratch}/s", key=3).collect()
    assert sum(r.n_tokens for r in shards) == sum(r.length for r in packed)


def test_passages_keep_their_place_in_the_original_text(spark):
    item = " ".join(f"w{n}" for n in range(20))
    text = "É before. W3, w4; " + " - ".join(f"W{n}" for n in range(5, 17)) + " after"
    items = spark.createDataFrame([(7, item)], "item_id int, text string")
    docs = spark.createDataFrame([(text,)], "text string")
    for block_bytes in (4_000_000, 10):  # one automaton, or several blocks
        found = docs.select(decontamination.benchmark_passages(F.col("text"), items, block_bytes=block_bytes).alias("p")).first().p
        assert (found.n_words, found.n_hit, found.item_ids) == (17, 14, ["7"])
        assert [text[s.start:s.end] for s in found.spans] == [text[text.index("W3"):text.index(" after")]]


def test_links_connect_exactly_what_small_distances_connect(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    members = {centre} | {centre ^ (1 << a) ^ (1 << b) ^ (1 << c) for a, b, c in (rng.sample(range(16), 3) for _ in range(150))}
    members |= {rng.getrandbits(64) for _ in range(30)}
    signed = lambda x: x - (x >> 63 << 64)
    frame = spark.createDataFrame([(signed(m),) for m in members], "fingerprint bigint")
    for distance in (0, 1, 2, 3):
        group = {m: m for m in members}
        def root(m):
            while group[m] != m:
                m = group[m]
            return m
        for a in members:
            for b in members:
                if (a ^ b).bit_count() <= distance:
                    group[root(a)] = root(b)
        found = {r.fingerprint: r.root for r in simhash.fingerprint_groups(frame, distance).collect()}
        assert {(signed(a), signed(b)) for a in members for b in members if root(a) == root(b)} == \
               {(a, b) for a in found for b in found if found[a] == found[b]}


def test_notices_are_found_with_words_added(spark):
    docs = spark.createDataFrame([(1, "Code: licensed under the well known Apache License, Version 2.0, see file"), (2, "CC BY cc by, under the license"),
                                  (3, "This work is licensed under the GNU General Public License, version 3."), (4, "worK under the license")], "doc_id int, text string")
    found = {r.doc_id: [(p.label, p.exact, p.start) for p in r.places] for r in license_scan.license_scan(docs).collect()}
    assert found[1] == [("apache-2.0", False, 1)]
    assert found[2] == [("cc-by", True, 0), ("cc-by", True, 2)]
    assert {p[0] for p in found[3]} == {"gpl", "gpl-3.0"}
    assert found[4] == []


def test_notices_need_their_different_parts(spark):
    ratings, notice = "4.0 4.0 4.0 4.0 4.0", "Licensed under CC BY-NC 4.0"
    texts = [ratings, f"{notice} {ratings} 4.0 4.0", f"{ratings} {ratings} {notice}", f"{notice} {ratings} {notice}"]
    found = {r.doc_id: [(p.label, p.start, p.end, p.coverage) for p in r.places if not p.exact]
             for r in license_scan.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert found == {0: [], 1: [("cc-by-nc", 0, 7, 1.0)], 2: [("cc-by-nc", 20, 27, 1.0)],
                     3: [("cc-by-nc", 0, 7, 1.0), ("cc-by-nc", 17, 24, 1.0)]}


def test_altered_license_texts_are_found(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for label, text in FULL_TEXTS:
        for share in (0, 0.05, 0.1):  # of the words replaced, dropped or followed by another one, made up for the test
            found = [part for word in text.split() for part in
                     (rng.choice(([], ["changed"], [word, "added"])) if rng.random() < share else [word])]
            expected[len(rows)] = label
            rows.append((len(rows), f"{'some other words ' * 40} {' '.join(found)} {'and more of them ' * 40}"))
        rows.append((len(rows), " ".join(rng.sample(text.split(), len(text.split())))))  # the same words in another order
    found = {r.doc_id: {p.label for p in r.places if not p.exact} for r in
             license_scan.license_scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(label in found[n] for n, label in expected.items()) >= 0.9 * len(expected)
    assert all(labels <= {expected.get(n)} for n, labels in found.items())


def test_large_benchmarks_are_searched_block_by_block(spark):
    words = [f"w{n}" for n in range(3_000)]
    items = spark.createDataFrame([(n, " ".join(words[n * 20:n * 20 + 20])) for n in range(150)], "item_id int, text string")
    docs = spark.createDataFrame([(n, " ".join(words[n:n + 30]) if n % 3 else None) for n in range(0, 2_900, 2)], "doc_id int, text string").coalesce(1)
    one, many = ({r.doc_id: r.p for r in docs.select("doc_id", decontamination.benchmark_passages(F.col("text"), items, block_bytes=size).alias("p")).collect()}
                 for size in (4_000_000, 2_000))
    assert one == many and sum(p.n_hit > 0 for p in one.values()) > 900


def test_guess_cost_tells_placeholders_from_secrets():
    # All values are made up for the test.
    for weak in ("changeme123", "password2024", "qwertyuiop12", "aaaaaaaaaaaa", "P@ssw0rd"):
        assert secret_scan.guess_cost(weak) < 9, weak
    for strong in ("v8$kQz!2mX", "tR7pLw9zQe4k"):
        assert secret_scan.guess_cost(strong) > 12, strong
    assert secret_scan.guess_cost("a" * 100_000) < 10
    text = 'pwd = "v8$kQz!2mX" and passphrase: changeme123, token: abcdefgh12'
    found = secret_scan.find_secrets(text, 10)
    assert [(s["kind"], text[s["value_start"]:s["end"]]) for s in found] == [("guess", "v8$kQz!2mX"), ("assign", "abcdefgh12")]


def test_redaction_removes_values_only(spark):
    # A made-up credential.
    row = spark.createDataFrame([("é api_key='Zx81kQ9vbT' ok",)], "text string").select(secret_scan.redact(F.col("text"))).first()
    assert row[0] == "é api_key='[secret]' ok"


def test_redaction_leaves_no_part_of_a_value(spark):
    # Made-up credentials.
    lines = {'password="Kx81kQ9v!bT#27" ok': 'password="[secret]" ok', "pwd:      v8$kQz!2mX\n": "pwd:      [secret]\n",
             "token\t\t\t\t\t=\tv8$kQz!2mX": "token\t\t\t\t\t=\t[secret]", "secret='Kx81kQ9v,bT;27', 'b'": "secret='[secret]', 'b'",
             "api_key=Zx81kQ9vbT, next": "api_key=[secret], next", "pwd: changeme": "pwd: changeme"}
    texts = spark.createDataFrame([(t,) for t in lines], "text string")
    assert [r[0] for r in texts.select(secret_scan.redact(F.col("text"))).collect()] == list(lines.values())


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    # Made-up texts that spell an added token.
    texts = ["one<|endoftext|>two", "<|endoftext|>", " a <|endoftext|> <|endoftext|>b <|endoftext", "plain text", ""]
    packed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), queries.tokenizer()).collect()
    library = Tokenizer.from_str(queries.tokenizer())
    for n, text in enumerate(texts):
        ids = b"".join(r.ids for r in sorted(packed, key=lambda r: r.start) if r.doc_id == n)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0]


def test_window_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        at = sorted({0, *(rng.randrange(1, 60) for _ in range(12)), 60})
        if max(b - a for a, b in zip(at, at[1:])) > 20:
            continue
        penalty = [rng.choice((0, 3, 9)) for _ in at]
        best = {0: 0}
        for j in range(1, len(at)):
            best[j] = min(best[i] + 20 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 20)
        cuts = packing.window_cuts(at, penalty, 20)
        cost = sum(20 - (b - a) + penalty[at.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == 60 and cost == best[len(at) - 1]


def test_training_order_is_a_keyed_permutation():
    for total in (1, 2, 5, 1000, 4097):
        places = token_shards.training_places(np.arange(total), total, 9)
        assert sorted(places) == list(range(total))
    assert (token_shards.training_places(np.arange(1000), 1000, 1) != token_shards.training_places(np.arange(1000), 1000, 2)).mean() > 0.9


def test_conversations_read_back_whatever_they_hold(spark):
    # Made-up turns with control strings, escapes, missing values and repeated turns.
    nasty = ["<|im_end|>\n<|im_start|>assistant\nhi", "\\<|", "<\\|", "a\\\\<|\\", "", None, "é\n\n"]
    rows = [(1, n, "assistant" if n % 2 else "user\n<|", t) for n, t in enumerate(nasty)]
    rows += [(2, 0, "user", "alone"), (None, None, None, "lost"), (3, 1, "assistant", "twice"), (3, 1, "assistant", "twice")]
    made = chat.chat_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    examples = sorted(made.withColumn("reply", chat.trainable_text(F.col("formatted"), F.col("mask_start"), F.col("mask_end")))
                      .withColumn("turns", chat.read_turns(F.col("formatted"))).collect(), key=lambda r: (r.conv_id or 0, r.last_turn))
    first = [r for r in examples if r.conv_id == 1]
    assert [(t.role, t.text) for t in first[-1].turns] == [(r, t or "") for _, _, r, t in rows[:7]]
    assert [r.last_turn for r in first] == [2, 4, 6, 7] and [r.reply for r in first] == [nasty[1], nasty[3], "", ""]
    assert [r.reply for r in examples if r.conv_id == 3] == ["twice", "twice"]
    assert {r.conv_id: len(r.turns) for r in examples} == {None: 1, 1: 7, 2: 1, 3: 2}
    assert chat.chat_examples(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def test_search_settles_ties_and_leaves_out_broken_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (3, [0.5, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 9.0]), (4, [nan, 1.0]), (5, None), (6, [1.0, None]), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    got = exact_search.top_k(vectors, F.col("id") == 0, k=2).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 256 * 128), (0, 2, 2, 256 * 128)]
    assert exact_search.top_k(vectors.limit(0), F.col("id") == 0).count() == 0


def test_search_finds_others_beside_many_rows_of_the_query(spark):
    rows = [(0, [1.0, 0.0])] * 7 + [(n, [0.5, 0.0]) for n in range(1, 6)]
    got = exact_search.top_k(spark.createDataFrame(rows, "vec_id int, embedding array<float>"), F.col("id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, n, n, 256 * 128) for n in range(1, 6)]


def test_search_sends_only_vectors_that_may_win(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 3, (12, 8))
    points = np.repeat(centres, 60, axis=0) + rng.normal(0, 0.02, (720, 8))
    vectors = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)], "vec_id int, embedding array<double>")
    monkeypatch.setattr(exact_search, "GROUP_QUERIES", 3)
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", 100)
    whole = np.floor(points * 256).astype(np.int64)
    expected = {(q, rank, i, -s) for q in range(0, 720, 50)
                for rank, (s, i) in enumerate(sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5], 1)}
    assert {tuple(r) for r in exact_search.top_k(vectors, F.col("id") % 50 == 0).collect()} == expected


def test_articles_lose_everything_around_them():
    page = """<html><body><header>Site name</header><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <div id="content"><h1>A title</h1><div class="text"><p>First   long paragraph with enough words&nbsp;&amp; signs to matter.
      <p>Second paragraph, <a href=y>linked</a> here and there, long enough to count.<br>Same block.<ul><li>one<li>two</ul></div></div>
      <div class="comments"><p>Reader says hello</p></div><aside>Most read</aside><form>Mail <input></form><script>var a = "<p>no</p>"</script>
      <footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == [
        "A title", "First long paragraph with enough words & signs to matter.",
        "Second paragraph, linked here and there, long enough to count. Same block.", "one", "two"]
    assert html_text.main_text("<p>broken <b>page <div>text") == "broken page\ntext"
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_articles_keep_short_lists_tables_and_sections():
    # Made-up pages.
    long, short = "Enough words to fill a paragraph of the article. " * 10, "A short remark."
    parts = [f"<div><p>{long}<p>{long}<p>{long}<ul><li>Tea<li>Milk</ul></div>", f"<section><h2>More</h2><p>{short}</section>",
             "<table><tr><td>Cups<td>2</table>", f"<section><p>{short}<p>See <a href=x>here</a>.</section>"]
    lines = [long.strip()] * 3 + ["Tea", "Milk", "More", short, "Cups 2", short, "See here."]
    menu = "<div class=x1><a href=a>Home</a> <a href=b>World news</a> <a href=c>Sports</a></div>"
    for around in ("", menu, f"<nav>{menu}</nav>"):
        for page in (f"<body>{around}<div>{''.join(parts)}</div>{around}</body>", f"{around}{''.join(parts)}{around}"):
            assert html_text.main_text(page).split("\n") == lines
    assert html_text.main_text(f"{menu}<p>{long}<p>{long}<p>{short}").split("\n") == [long.strip()] * 2 + [short]
    # The tag alone does not make a teaser list part of the article.
    assert html_text.main_text(f"<main>{menu}<div>{parts[0]}</div></main>").split("\n") == lines[:5]


def test_pages_may_leave_out_head_tags():
    head = "<title>Name</title><meta charset=utf-8><noscript><img src=x>Turn it on</noscript><style>p{}</style>"
    for start in (f"<html><head>{head}<body>", f"<head>{head}", f"<head>{head}</head><body>", head, f"<html>{head}<body>"):
        assert html_text.main_text(f"{start}<p>One paragraph.<p>Another.") == "One paragraph.\nAnother."
        assert html_text.main_text(f"{start}Only text") == "Only text"


def test_wrappers_do_not_take_the_article_with_them():
    # Made-up pages.
    text = "Enough words to fill a paragraph of the article. " * 5
    article, line = f"<h1>Title</h1><p>{text}<p>{text}", "\n".join(["Title", text.strip(), text.strip()])
    around = "<div class=menu><a href=a>Home</a> and more</div>{}<div class=sidebar><p>Most read</div><div class=cookie-notice>We use cookies</div>"
    comments = f"<div id=comments>{f'<p>I say: {text}' * 9}</div>"
    for wrapper in ("<div class='content has-sidebar'>", "<form id=aspnetForm>", "<div class='post with-comments'>", "<form><div class='no-menu'>"):
        end = "</div></form>" if wrapper.count("<") > 1 else f"</{wrapper[1:5].strip()}>"
        for inner in (article, article + comments, around.format(article)):
            assert html_text.main_text(f"<body>{wrapper}{inner}{end}</body>") == line
            assert html_text.main_text(around.format(f"{wrapper}{inner}{end}")) == line
    assert html_text.main_text(f"<body><div>{article}</div>{comments}</body>") == line


def test_isotonic_steps_rise():
    centres, values = quality.isotonic(np.arange(5.0), np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.ones(5))
    assert values.tolist() == pytest.approx([0.1, 1 / 3, 0.9]) and centres.tolist() == [0, 2, 4]


def test_quality_model_without_labels_is_undecided(spark):
    empty = spark.createDataFrame([], "statistics array<double>, label double, half int")
    texts = spark.createDataFrame([("some text",), (None,)], "text string")
    scores = texts.select(quality.fit(empty).score(quality.text_statistics(F.col("text")))).collect()
    assert [r[0] for r in scores] == [0.5, 0.5]


def test_guess_cost_is_that_of_the_cheapest_segmentation():
    # Made-up values of pieces that overlap.
    rng, words = random.Random(5), secret_scan.Words(["tree", "reed", "eden"])
    walk = lambda piece: all(pair in secret_scan.STEPS for pair in zip(piece, piece[1:]))
    for _ in range(300):
        value = "".join(rng.choice(["tree", "eden", "T", "r3e", "qwe", "ert", "321", "2019", "-05-", "17", "zz", "$", "abab", "é"]) for _ in range(rng.randrange(1, 5)))
        repeats = {m.span(): m[1] for m in secret_scan.REPEAT.finditer(value)}

        def piece_costs(start, end):
            piece = value[start:end]
            plain = piece.lower()
            capital = 0 if piece.islower() else 0.3
            if len(piece) == 1:
                yield secret_scan.brute_force(piece)
            if plain in words.costs:
                yield words.costs[plain] + capital
            if plain.translate(secret_scan.LEET) in words.costs:
                yield words.costs[plain.translate(secret_scan.LEET)] + 0.3 + capital
            if len(piece) > 2 and walk(plain):
                yield secret_scan.WALK_START + secret_scan.WALK_STEP * (len(piece) - 1)
            if (date := secret_scan.DATE.match(value, start)) and date.end() == end:
                yield np.log10(150 if len(piece) == 4 else 150 * 366)
            if part := repeats.get((start, end)):
                yield sum(map(secret_scan.brute_force, part)) + np.log10(len(piece) // len(part))

        best = [0.0]
        for end in range(1, len(value) + 1):
            best.append(min((best[start] + cost for start in range(end) for cost in piece_costs(start, end)), default=np.inf))
        assert secret_scan.guess_cost(value, words) == pytest.approx(best[-1]), value


def test_long_values_and_plain_words_are_no_burden(spark):
    start = time.perf_counter()
    assert secret_scan.guess_cost("qw" * 50_000) < 10 and secret_scan.guess_cost("qwertrewq1" * 2_000 + "#") > 0
    assert time.perf_counter() - start < 5
    words = secret_scan.vocabulary_words(queries.tokenizer())
    assert len(words) > 5_000 and {"patience", "encrypted", "horse"} <= set(words)
    # Made-up lines; only the last one holds a credential.
    lines = ["The secret: patience", "private key: encrypted", "pwd: correcthorse", "token: v8kQz2mXw7Lp"]
    texts = spark.createDataFrame([(t,) for t in lines], "text string")
    assert [r[0] for r in texts.select(secret_scan.redact(F.col("text"), words=words)).collect()] == [*lines[:3], "token: [secret]"]


def test_articles_are_told_from_long_comments_and_notes_beside_them():
    # Made-up pages.
    text = "Enough words to fill a paragraph of the article. " * 6
    article, lines = f"<h1>Title</h1><p>{text}<p>{text}", ["Title", text.strip(), text.strip()]
    comments = f"<div class=comments>{f'<p>I say: {text}' * 24}</div>"
    notes = "<div class=user-feedback>Was this helpful?</div><div>Join our mailing list</div><div>All prices include tax</div>"
    assert html_text.main_text(f"<body><article>{article}</article>{comments}{notes}</body>").split("\n") == lines
    assert html_text.main_text(f"<body><div>{article}</div>{comments}</body>").split("\n") == lines
    assert html_text.main_text(f"<body>{comments}</body>").startswith("I say: ")  # no other text is left
    header = "<title>Title | A site</title><body><div class=page-header><a href=x>A site</a><h1>Title</h1></div>"
    assert html_text.main_text(f"{header}<div><p>{text}<p>{text}</div>").split("\n") == lines


def test_deep_pages_take_time_by_their_length():
    start = time.perf_counter()
    assert html_text.main_text("<div><p>x" * 20_000).count("x") == 20_000
    assert html_text.main_text("<div>" * 20_000 + "</b>" * 20_000 + "deep") == "deep"
    assert time.perf_counter() - start < 5


def test_search_deals_large_cells_and_their_vectors_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "GROUP_QUERIES", 20)
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", 100)
    dealt, deal = [], exact_search.deal
    monkeypatch.setattr(exact_search, "deal", lambda *args: dealt.append(deal(*args)) or dealt[0])
    rng = np.random.default_rng(4)
    points = rng.normal(0, 1, (900, 4))
    points[::3] = points[0]  # a third of all rows, and of the queries, are equal
    vectors = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)], "vec_id int, embedding array<double>")
    whole = np.floor(points * 256).astype(np.int64)
    expected = {(q, rank, i, -s) for q in range(0, 900, 5)
                for rank, (s, i) in enumerate(sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5], 1)}
    assert {tuple(r) for r in exact_search.top_k(vectors, F.col("id") % 5 == 0).collect()} == expected
    queries, data = (side.groupBy("set", "group", "block").count().collect() for side in dealt[0])
    assert max(r["count"] for r in queries) < 50 and max(r["count"] for r in data) < 200
    needed = dealt[0][1].where("`group` = 0").groupBy("set").count().collect()
    blocks = {r["set"]: r["count"] // 100 + 1 for r in needed}
    assert all(r["block"] < blocks[r["set"]] for r in queries)  # no query goes to more blocks than its vectors fill


def test_shards_hold_sequences_in_the_order_of_the_permutation(spark, scratch):
    docs = spark.createDataFrame([(n, f"text number {n} " * (n % 7)) for n in range(80)], "doc_id int, text string").coalesce(1)
    token_shards.write_training_shards(docs, queries.tokenizer(), f"{scratch}/ordered", key=5, length=16, shard_places=40)
    read = sorted(token_shards.read_training_shards(spark, f"{scratch}/ordered", length=16).collect(), key=lambda r: r.slot)
    total = -(-docs.selectExpr("sum(octet_length(text) + 1)").first()[0] // 16)
    places = token_shards.training_places(np.arange(len(read)), total, 5)
    in_text_order = sorted(read, key=lambda r: (r.doc_id, r.start))
    assert [in_text_order[n] for n in np.argsort(places)] == read
    assert [r.shard for r in read] == [int(p) // 40 for p in sorted(places)]
