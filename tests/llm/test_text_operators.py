"""Shards, boilerplate lines, languages, token totals, neighbours, main text and scores on small
rows made up for the tests, against plain versions of the same rules."""

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import language_id, line_frequency, main_text, maxent_lm, sharding, topk_search
from kpiforge.llm.dom import parse
from kpiforge.llm.words import split_words


def test_shards_are_even_gapless_and_move_only_into_the_new_one(spark):
    keys = spark.range(4000).withColumn("slot", F.lit("old")).repartition(3).unionByName(spark.createDataFrame([(None, "x"), (7, "y"), (7, "z")], "id long, slot string"))
    rows = sharding.assign_shards(keys, "id", 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert len(rows) == 4003 and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) and 350 < len(s) < 650 for s in slots.values())
    assert 0 < sum(r.grown_shard == 8 for r in rows) < 700
    assert len({r.shard for r in rows if r.id == 7}) == 1
    assert sharding.assign_shards(keys.limit(0), "id").count() == 0


def test_boilerplate_equals_a_count_by_hand(spark):
    pages = [(i, "a", f"menu\nown {i}\n \nfoot") for i in range(9)] + [(20 + i, "a", "copy\nmenu") for i in range(9)]
    pages += [(40 + i, None, f"menu\nx{i}") for i in range(6)] + [(60, "b", "menu"), (61, "b", None), (62, "b", "")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_frequency.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string"), ratio=0.5).collect()}
    expected = {}
    for i, host, text in pages:
        texts = {t for _, h, t in pages if h == host and t is not None}
        found = Counter(line for t in texts for line in set(t.split("\n")))
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.strip() or found[x] < max(2, 0.5 * len(texts))]
        expected[i] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
    assert got == expected


def test_lines_of_near_copies_stay(spark):
    def line(page, k):
        return " ".join(f"w{page}x{k}x{i}" for i in range(20))

    pages = [(i, "a", "\n".join(["menu", *(line(i, k) for k in range(8))])) for i in range(40)]
    # A third of the pages are one page with a word changed in one of its lines.
    pages += [(100 + i, "a", "\n".join(["menu", *(line(99, k) + (f" edit{i}" if k == i % 8 else "") for k in range(8))])) for i in range(20)]
    got = {r.doc_id: r.text for r in line_frequency.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string")).collect()}
    assert got == {i: text.removeprefix("menu\n") for i, _, text in pages}


def test_lines_of_white_space_stay_and_column_names_may_clash(spark):
    # Made-up pages: two of three share lines, one of them of white space only.
    pages = [(1, "a", "top\n\t\r\nx y", 7), (2, "a", "top\n\t\r\nz", 8), (3, "a", "w", 9)]
    table = spark.createDataFrame(pages, "lines long, host string, text string, kept long")
    got = line_frequency.drop_boilerplate(table, "host")
    assert got.columns == ["lines", "host", "text", "kept", "n_dropped"]
    assert sorted(map(tuple, got.collect())) == [(1, "a", "\t\r\nx y", 7, 1), (2, "a", "\t\r\nz", 8, 1), (3, "a", "w", 9, 0)]
    assert line_frequency.drop_boilerplate(table.limit(0), "host").count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    rows = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = rows.filter("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in held_out) > 0.95 * len(held_out)


def test_language_of_texts_without_letters_or_samples(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "word")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score, r.accepted) for r in language_id.identify(texts, [("xx", b"some words")]).collect()}
    assert got == {1: ("und", 0.0, False), 2: ("und", 0.0, False), 3: ("und", 0.0, False), 4: ("xx", 1.0, True)}
    assert language_id.identify(texts, []).filter("lang_pred <> 'und'").count() == 0


def test_neighbours_of_zero_vectors(spark):
    vectors = spark.createDataFrame([(i, [0, 0]) for i in range(4)], "vec_id long, weights array<long>")
    got = topk_search.top_neighbours(vectors, "vec_id = 2", 2).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 0, 0), (2, 2, 1, 0)]
    assert topk_search.top_neighbours(vectors.limit(0), "vec_id = 2").count() == 0


def test_neighbours_equal_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATE_ROWS", 16)
    dice = np.random.default_rng(5)
    vectors = [(i, dice.integers(-2, 3, 6).tolist()) for i in range(70)] + [(90, None), (91, [1, None]), (92, []), (None, [1])]
    got = defaultdict(list)
    for r in topk_search.top_neighbours(spark.createDataFrame(vectors, "vec_id long, weights array<int>"), "vec_id % 10 = 0", 4).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    usable = [(i, v) for i, v in vectors if i is not None and v is not None and None not in v]
    for q, own in usable:
        if q % 10 == 0:
            scores = [(i, sum(a * b for a, b in zip(own, v, strict=False))) for i, v in usable if i != q]
            assert got.pop(q) == sorted(scores, key=lambda x: (-x[1], x[0]))[:4]
    assert not got


def test_blocks_of_broken_markup():
    page = parse("<p>a &amp; b<p>c<b>d</b><br>e<script>x='</p>'</script><ul><li>f<li>g</ul>h < i<!-- j --><select><option>k</select>")
    assert [text for _, text in page.blocks] == ["a & b", "cd e", "f", "g", "h < i"]
    assert parse("").blocks == []


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<head><title>t</title><meta name=a><body><p>a</p>", ["a"]),
        ("<head><title>t</title><link rel=b><p>a</p>", ["a"]),
        ("<head><script>if (i<n) x = '</script></head><body><p>it's a</p>", ["it's a"]),
        ("<div><button>b<p>c</p></div><p>a</p>", ["a"]),
        ("<ul><li><select><option>b</ul><p>a</p>", ["a"]),
        ("<div><svg><style>g>a{b:'}</style><text>b</text></div><p>a</p>", ["a"]),
        ("<div><button><div>b</div>c</button>a</div>", ["a"]),
    ],
)
def test_missing_end_tags_of_hidden_elements(html, expected):
    assert [text for _, text in parse(html).blocks] == expected


def test_main_text_in_another_layout(spark, sf001):
    trees = main_text.fit_trees(spark.read.parquet(f"{sf001}/pages.parquet"))
    prose = [f"Paragraph {i} of the story, long enough to be read as text of the page. " * 3 for i in range(4)]
    html = '<body><nav><a href="/">Home</a></nav><article><h1>Title</h1>' + "".join(f"<p>{p}</p>" for p in prose) + '</article><div class="comments"><p>I liked it.</p></div><footer>Imprint</footer></body>'
    pages = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, trees).collect()}
    assert got == {1: "\n".join(["Title", *(p.strip() for p in prose)]), 2: "", 3: ""}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_scores_beat_word_counts_on_held_out_texts(spark, sf001):
    rows = maxent_lm.document_scores(spark, sf001).collect()
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = Counter()
    tokens = {i: [*words_of(text), None] for i, text in documents.items()}
    for r in rows:
        if not r.held_out:
            counts.update(tokens[r.doc_id])
    total = sum(counts.values())
    for r in rows:
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(tokens[r.doc_id]), total, sum(counts[w] > 0 for w in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def gradient_step_input():
    rng = np.random.default_rng(5)
    low = [0, 0, *(maxent_lm.BUCKETS + i * maxent_lm.ENDINGS for i in range(maxent_lm.DISTANCES))]
    high = [maxent_lm.BUCKETS] * 2 + [start + maxent_lm.ENDINGS for start in low[2:]]
    rows = rng.integers(low, high, (maxent_lm.STEP_WORDS, len(low))).astype(np.int32)
    rows[::3] = rows[0]
    weights = rng.normal(0, 0.1, (high[-1], maxent_lm.CLASSES)).astype(np.float32)
    return weights, np.full(len(weights), 1e-2, np.float32), np.zeros(len(weights)), rows, rng.integers(0, maxent_lm.CLASSES, len(rows))


def test_gradient_step_follows_every_row():
    weights, squares, times, rows, right = gradient_step_input()
    expected, met, sizes = weights.astype(float), np.zeros(len(weights)), squares.astype(float)
    error = np.exp(sum(expected[column] for column in rows.T))
    error = (error / error.sum(axis=1, keepdims=True) - np.eye(maxent_lm.CLASSES)[right]) / np.sqrt(len(rows))
    for column in rows.T:
        gradient = np.zeros_like(expected)
        np.add.at(gradient, column, error)
        np.add.at(met, column, 1)
        sizes += (gradient**2).mean(axis=1)
        expected -= maxent_lm.LEARNING_RATE / rows.shape[1] * gradient / np.sqrt(sizes)[:, None]
    maxent_lm._step(weights, squares, times, rows, right)
    assert (times == met).all()
    assert np.allclose(weights, expected, atol=1e-5) and np.allclose(squares, sizes, rtol=1e-4)


def test_gradient_step_costs_little_more_than_plain_sums():
    weights, squares, times, rows, right = gradient_step_input()
    error = np.ones((len(rows), maxent_lm.CLASSES), np.float32)

    def plain_sums():
        for column in rows.T.astype(np.uint16):
            order = np.argsort(column, kind="stable")
            starts = np.flatnonzero(np.diff(column[order], prepend=column.max() + 1))
            np.add.reduceat(error.take(order, axis=0), starts, axis=0)

    def seconds(work):
        start = time.thread_time()
        work()
        return time.thread_time() - start

    both = [(seconds(lambda: maxent_lm._step(weights, squares, times, rows, right)), seconds(plain_sums)) for _ in range(50)]
    assert min(step for step, _ in both) < 1.35 * min(sums for _, sums in both)


def test_every_training_document_shapes_the_weights(spark, tmp_path):
    rare = [f"rare{i}" for i in range(40)]
    common = spark.range(40_000).select(F.lit("a").alias("text"))
    training = common.unionByName(spark.createDataFrame([(w,) for w in rare], "text string")).select(F.monotonically_increasing_id().alias("doc_id"), "text")
    model = maxent_lm.fit(training, str(tmp_path / "model"))
    buckets = next(split_words(pa.array(rare))).hashes % np.uint64(maxent_lm.BUCKETS)
    assert model.weights[buckets.astype(int)].any(axis=1).all()


def test_neighbours_of_large_weights_rare_components_and_repeated_ids(spark):
    # The first component is in all vectors and the second in few; scores go beyond 32 bits; id 3 stands on two vectors.
    vectors = [(i, [(-1) ** i * (i + 1) * 2**16, (i % 9 == 0) * 7]) for i in range(40)] + [(3, [2**20, 1]), (None, [2**30, 1])]
    got = defaultdict(list)
    for r in topk_search.top_neighbours(spark.createDataFrame(vectors, "vec_id long, weights array<long>"), "vec_id IN (0, 9, 18)", 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in (0, 9, 18):
        scores = [(i, sum(a * b for a, b in zip(vectors[q][1], v, strict=True))) for i, v in vectors if i not in (None, q)]
        assert got[q] == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]


def test_postings_of_most_rows_are_added_whole():
    rows, weights = np.array([0, 1, 3]), np.array([5, 6, 7])
    where, posting = topk_search._posting(rows, weights, 4)
    assert where == slice(None) and posting.tolist() == [5, 6, 0, 7]
    assert topk_search._posting(rows, weights, 40) == (rows, weights)
    assert topk_search._sum_type(np.array([2**15]), np.array([-(2**15)]), 1) is np.int32
    assert topk_search._sum_type(np.array([2**15]), np.array([-(2**15)]), 2) is np.int64
    assert topk_search._sum_type(np.array([-(2**63)]), np.array([1]), 1) is np.int64
