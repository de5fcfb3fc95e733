"""Operators that compare rows: near duplicates, repeated passages, nearest neighbours.

All texts and vectors are made up for the tests.
"""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import groups, nearest, passages, simhash, vectors
from gridcast.operators.components import connected_components


def _components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_connected_components(spark):
    rng = np.random.default_rng(0)
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 180)]
    loose = [tuple(map(int, x)) for x in rng.integers(200, 300, (60, 2))]
    links = chain + star + loose + star[:5]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = _components(300, links)
    assert found == {n: want[n] for n in {x for l in links for x in l if l[0] != l[1]}}
    none = spark.createDataFrame([], "a bigint, b bigint")
    assert connected_components(none).count() == 0


def test_every_two_rows_of_a_key_meet_once(spark):
    rows = spark.range(60).select("id", F.when(F.col("id") < 50, 1).otherwise(F.col("id"))
                                  .cast("long").alias("key"))
    units = groups.compare_units(rows, "key", "id", most=8)
    a, b = units.alias("a"), units.alias("b")
    met = (a.join(b, "unit").where("a.id < b.id and (a.side != b.side or a.side is null)")
           .groupBy("a.id", "b.id").count().toPandas())
    assert len(met) == 50 * 49 // 2 and (met["count"] == 1).all()
    assert units.groupBy("unit").count().agg(F.max("count")).first()[0] < 50


def test_fingerprint_equals_its_definition():
    for text in ("One two THREE four five\tsix", "just two", "É a b c d e"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << k for k in range(64)
                   if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0


def test_index_finds_all_near_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 80, dtype=np.uint64)
    near = [base]
    for bits in range(1, 7):
        flips = [sum(1 << int(k) for k in rng.choice(64, bits, False)) for _ in base]
        near.append(base ^ np.array(flips, np.uint64))
    codes = np.unique(np.concatenate(near))
    rng.shuffle(codes)
    starts = np.array([0, 1, 10, 300])
    unit = np.repeat(np.arange(4), np.diff([*starts, len(codes)]))
    codes = codes[np.lexsort((simhash.gray_rank(codes), unit))]
    found = [p for a, b in simhash.near_pairs(codes, starts, 4)
             for p in zip(a.tolist(), b.tolist(), strict=True)]
    differ = np.bitwise_count(codes[:, None] ^ codes)
    want = np.argwhere(np.triu(differ <= 4, 1) & (unit[:, None] == unit))
    assert sorted(found) == [tuple(x) for x in want.tolist()]


@pytest.mark.parametrize("rows", [10, 1 << 24, 1 << 40])
def test_near_fingerprints_agree_on_a_mask(rows):
    rng = np.random.default_rng(2)
    masks = simhash.block_masks(rows, 4)
    for _ in range(300):
        change = sum(1 << int(k) for k in rng.choice(64, 4, False))
        assert any(change & m == 0 for m in masks)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_near_duplicate_documents(spark, data_root, table):
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    found = simhash.near_duplicates(docs).toPandas().sort_values("doc_id")
    codes, ids = found.fingerprint.to_numpy().view(np.uint64), found.doc_id.to_numpy()
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    label = ids.copy()
    while True:
        least = np.where(near, label, label.max()).min(1)
        if (least == label).all():
            break
        label = least
    assert found.component_id.tolist() == label.tolist()


def _words(rng, n):
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


def test_repeated_passages(spark):
    rng = np.random.default_rng(3)
    passage, own = " ".join(_words(rng, 60)), [" ".join(_words(rng, 40)) for _ in range(9)]
    texts = [own[0] + " " + passage + " " + own[1], own[2] + "\n" + passage.upper() + "\n" + own[3],
             own[4], own[5] + " Good day to you all.", own[6] + " Good day to you all.",
             None, "", own[7] + " " + passage + " " + passage]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[0], "kept")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string")
    found = passages.remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "digest", "removed"]
    found = {r.doc_id: r for r in found.collect()}
    for i in (0, 2, 3, 4, 5, 6, None):
        assert found[i].text == (texts[0] if i is None else texts[i]) and not found[i].removed
    for i, copies in ((1, 1), (7, 2)):
        gone = sum(len(texts[i][s.start:s.end].split()) for s in found[i].removed)
        assert 36 * copies <= gone <= 60 * copies
        assert all(w in found[i].text for w in own[2 if i == 1 else 7].split())
        assert len(found[i].text) == len(texts[i]) - sum(s.end - s.start for s in found[i].removed)


def test_repeated_lines_and_paragraphs(spark):
    rng = np.random.default_rng(7)
    own = [" ".join(_words(rng, 9)) for _ in range(8)]
    line, block = "All rights reserved.", [" ".join(_words(rng, 5)) for _ in range(2)]
    texts = [f"{own[0]}\n{line}\n{own[1]}", f"{own[2]}\n  ALL rights  reserved.\n{own[3]}",
             "A short text.", "A short text.", f"{own[4]} {line} {own[5]}",
             f"{own[6]}\n\n{block[0]}\n{block[1]}\n", f"{' '.join(block)}\n{own[7]}\n{own[7]}",
             f"{block[0]} {block[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text.split() for r in passages.remove_repeated_passages(docs).collect()}
    want = {**dict(enumerate(texts)), 1: f"{own[2]} {own[3]}", 3: "", 6: own[7], 7: ""}
    assert found == {i: t.split() for i, t in want.items()}


def test_repeated_lines_of_rows_with_one_id(spark):
    texts = [f"The same line.\nLine number {i}." for i in range(5)]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id bigint, text string")
    found = [r.text for r in passages.remove_repeated_passages(docs).collect()]
    assert sum("The same line." in t for t in found) == 1
    assert sorted(t.splitlines()[-1] for t in found) == [t.splitlines()[-1] for t in texts]


def _embeddings(spark, rng):
    base = rng.normal(size=(150, 16))
    close = base[:60] + rng.normal(0, 0.12, (60, 16))
    copies = np.repeat(base[:1], 30, 0)
    x = np.concatenate([base, close, copies, base[5:8] * 1e-200])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15,
           [float("inf")] * 16]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 16)]
    return x, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def test_near_duplicate_vectors(spark):
    x, table = _embeddings(spark, np.random.default_rng(4))
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    y = x / np.abs(x).max(1, keepdims=True)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = np.triu(y @ y.T >= 0.9, 1)
    total, most = sum(found[i].n_links for i in range(len(x))), 2 * int(near.sum())
    assert 0.98 * most <= total <= most
    assert found[0].component_id == found[225].component_id == 0 and not found[225].kept
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
               for i in range(1000, 1005))
    assert found[None].n_links == 0 and found[None].kept


@pytest.mark.parametrize(("sample", "block"), [(8000, 2048), (60, 2048), (60, 5)])
def test_nearest_vectors(spark, monkeypatch, sample, block):
    monkeypatch.setattr(nearest, "SAMPLE", sample)
    monkeypatch.setattr(nearest, "BLOCK", block)
    x, table = _embeddings(spark, np.random.default_rng(5))
    found = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    queries = range(0, len(x), 20)
    score = x @ x.T
    hits = 0
    for q in queries:
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and q not in own.vec_id.tolist()
        assert np.allclose(own.score, score[q, own.vec_id], rtol=1e-12)
        best = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-score[q, i], i))[:10]
        hits += np.sum(own.score.to_numpy() >= score[q, best[-1]] - 1e-9)
    assert hits >= 0.9 * 10 * len(queries) and set(found.query_id) == set(queries)


def test_nearest_of_few_and_of_equal_vectors(spark):
    schema = "vec_id bigint, embedding array<double>, cell string"
    rows = [(i, [1.0, 2.0], "x") for i in range(6)] + [(6, None, "x"), (7, [0.0, 0.0], "x")]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, schema), F.col("vec_id") % 3 == 0, k=4)
    assert {q: [r.vec_id for r in found.where(f"query_id = {q}").orderBy("rank").collect()]
            for q in (0, 3)} == {0: [1, 2, 3, 4], 3: [0, 1, 2, 4]}
    few = nearest.nearest_vectors(spark.createDataFrame(rows, schema), F.col("vec_id") == 0)
    assert few.count() == 5
    assert nearest.nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_cells_are_visited_in_order():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=5), rng.normal(size=7)
    sums = [a[i] + b[j] for i, j in nearest.visit(a, b)]
    assert len(sums) == 35 and sums == sorted(sums, reverse=True)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_stages(spark, data_root, table):
    folder = f"{data_root}/{table}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("mine"))
    docs = docs.union(docs.limit(5))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert docs.count() <= before, name
    assert docs.count() == docs.select("doc_id").distinct().count()
    assert docs.where("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_near_duplicates_with_shared_ids(spark):
    rng = np.random.default_rng(8)
    a, b, c, d = (" ".join(_words(rng, 80)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (2, c), (2, c), (3, c), (3, d), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted(
        [(1, a), (2, b), (2, c), (3, d), (0, a), (0, a)])


def test_pipeline_of_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
