"""Shuffled shards, repair of conversations, whitening. Conversations are made up for the tests."""

import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import conversations, sharding, whitening
from gridcast.llm.conversations import COST, Repair, Turn


# --- sharding -------------------------------------------------------------------------
@pytest.mark.parametrize("rows", [1, 2, 3, 10, 97, 100, 5000])
def test_shuffle_is_a_permutation(rows):
    shuffle = sharding.Shuffle(rows, 3)
    places = shuffle.places(np.arange(rows))
    assert sorted(places) == list(range(rows))
    assert (shuffle.numbers(places) == np.arange(rows)).all()
    if rows == 5000:
        assert abs(np.corrcoef(places, np.arange(rows))[0, 1]) < 0.05
        assert (places != sharding.Shuffle(rows, 4).places(np.arange(rows))).mean() > 0.99


def _documents(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string, shard string").write.parquet(
        f"{folder}/documents.parquet")
    return str(folder)


def test_shards_of_odd_documents(spark, tmp_path):
    rows = [(i, f"text {i}", "own") for i in range(40)] + [(5, "copy", None)] * 30
    rows += [(None, None, "own"), (None, "", "own"), (7, "é" * 50_000, "own")]
    found = sharding.sharded_documents(spark, _documents(spark, tmp_path, rows)).toPandas()
    assert list(found.columns) == ["doc_id", "size", "text_crc32", "law", "shard", "slot",
                                   "grown_shard"]
    want = sorted((-1 if i is None else i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
                  for i, t, _ in rows)
    assert sorted(zip(found.doc_id.fillna(-1).astype(int), found["size"], found.text_crc32)) == want
    sizes = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert set(sizes["count"]) == {9, 10} and (sizes["min"] == 0).all() and len(sizes) == 8
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert set(found.law) == {"rows"} and found.grown_shard.isna().all()


def test_shards_do_not_depend_on_partitions(spark):
    rows = spark.range(300).select((F.col("id") % 100).alias("k"), F.lit("x").alias("slot"))
    one, many = (sharding.shuffled(r, ["k"], 3).toPandas()
                 .sort_values(["shard", "slot"]).to_numpy().tolist()
                 for r in (rows.coalesce(1), rows.repartition(7)))
    assert one == many and len(one) == 300
    assert sharding.shuffled(rows.where("k < 0"), ["k"]).count() == 0


def test_written_shards_are_in_order(spark, tmp_path):
    placed = sharding.shuffled(spark.range(50), ["id"], 2)
    sharding.write_shards(placed, f"{tmp_path}/shards", rows_per_file=10)
    slots = [r.slot for r in spark.read.parquet(f"{tmp_path}/shards/shard=1/part=2").collect()]
    assert slots == list(range(20, 25))


# --- conversations --------------------------------------------------------------------
def _cheapest(turns):
    """All edits with up to two inserted turns in each gap, tried one after another."""
    best = (3 * len(turns) + 0.5, "", "")

    def go_on(i, letters, roles, cost, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters, roles))
        if inserted < 2:
            for role in "ua":
                go_on(i, letters + "I", roles + role, cost + 2, inserted + 1)
        if i < len(turns):
            cut = turns[i].fault == "truncated"
            if turns[i].fault not in ("blank", "duplicate"):
                go_on(i + 1, letters + "K", roles + (turns[i].role[:1] or "?"), cost + cut, 0)
                for role in "ua":
                    go_on(i + 1, letters + "R", roles + role, cost + 2 + cut, 0)
            go_on(i + 1, letters + "D", roles, cost + 3, 0)

    go_on(0, "", "", 0, 0)
    return best


@pytest.mark.parametrize("width", [8, 96])
def test_repairs_are_the_cheapest(width):
    rng = random.Random(width)
    for _ in range(150):
        turns = [Turn(i, rng.choice(["user", "assistant"] * 3 + ["system", "tool", ""]), "x",
                      rng.choice([None] * 3 + ["blank", "duplicate", "truncated"]))
                 for i in range(rng.randint(0, 4))]
        repair = Repair(width)
        edits = [e for t in turns for e in repair.add(t)] + repair.finish()
        cost = sum(COST[e.letter] for e in edits) + sum(
            e.letter in "KR" and e.turn.fault == "truncated" for e in edits)
        letters = "".join(e.letter for e in edits)
        assert (cost, letters, "".join(e.role[0] for e in edits if e.role)) == _cheapest(turns)


def test_long_conversations_settle():
    rng, repair = random.Random(5), Repair()
    turns = [Turn(i, rng.choice(["user", "assistant"]), "x", None) for i in range(5000)]
    letters = [e.letter for t in turns for e in repair.add(t)]
    assert len(repair.waiting) < 200 and repair.width < 400
    letters += [e.letter for e in repair.finish()]
    assert len(letters) - letters.count("I") == 5000


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"),
            (1, 3, "assistant", "Hi there"), (2, None, None, None), (2, 0, "user", "\t \n"),
            (3, 5, "assistant", "Yes."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    turns = spark.createDataFrame([(*r, "more") for r in rows],
                                  "conv_id int, turn int, role string, text string, edit string")
    edits = conversations.repaired_turns(turns)
    found = {r.conv_id: r for r in conversations.repair_summary(edits).collect()}
    digest = lambda s: sha256(s.encode()).hexdigest()
    assert tuple(found[1])[1:] == (1, 0, 1, 1, 1, 4, "KKDK", digest(
        "system:Be brief.\nuser:Hello?\nassistant:Hi there"))
    assert tuple(found[2])[1:] == (0, 2, 0, 0, 1, 6, "DD", digest(""))
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:Yes."))
    assert found[None].audit == "KK"
    assert conversations.repair_summary(conversations.repaired_turns(turns.where("false"))).count() == 0


# --- whitening ------------------------------------------------------------------------
def test_triangle_and_rotation_give_eigenvectors():
    rng = np.random.default_rng(0)
    for size, rank in ((1, 1), (5, 5), (8, 3), (31, 31)):
        x = rng.normal(size=(size, rank)) * rng.uniform(0.1, 30, rank)
        a = x @ x.T
        triangle, order = whitening.pivoted_cholesky(a)
        assert triangle.shape == (size, rank) and np.allclose(triangle, np.tril(triangle))
        assert np.allclose(triangle @ triangle.T, a[np.ix_(order, order)])
        turned = whitening.orthogonal_columns(triangle)
        values = np.sort((turned ** 2).sum(0))[::-1][:rank]
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:rank], rtol=1e-10)


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 3).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:3] + odd)]
    spark.createDataFrame([(*r, "extra") for r in rows],
                          "vec_id bigint, embedding array<double>, codes string").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 403 * 6 and set(found.n) == {403} and found.identity_error.max() < 1e-9
    x = np.floor(np.array(vectors + vectors[:3]) * 64).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - x.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-8)
    assert np.allclose(found.explained[:6].sum(), 1)
    exact = [sum((403 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == exact


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0])] * 4])
def test_whitening_without_variance(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_large_deviations_are_exact_or_null():
    model = whitening.Whitening(10 ** 9, np.array([0]), None, None, 1.0)
    assert whitening.squared_deviation(np.array([[2], [9]]), model) == [4 * 10 ** 18, None]
