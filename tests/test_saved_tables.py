"""Tables that are saved, refreshed and compacted while jobs read them."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from gridcast.plans import exploration as ex
from gridcast.plans import hourly, ingest, study
from gridcast.sources.history import write_days
from gridcast.sources.versions import VersionedTable
from gridcast.streaming import jobs

FACTS = "square_id bigint, ts timestamp_ntz, internet float"


def _new_folder():
    return tempfile.mkdtemp(prefix="run-")


def _facts(spark, days, value, squares=3):
    return spark.createDataFrame([(s, dt.datetime(2031, 10, d, h), value) for s in range(squares)
                                  for d in days for h in (1, 2)], FACTS)


def test_a_small_day_gets_one_file_and_a_large_one_several(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 4500, 1).otherwise(
        F.col("id") % 9 + 2).cast("int").alias("day"))
    folder = _new_folder()
    table = VersionedTable(spark, folder, "day", ["id"], rows_per_file=1500)
    table.append(rows.repartition(20))
    files = [len(glob.glob(f"{folder}/data/{p.folder}/*.parquet")) for p in table.pieces]
    assert sorted(files) == [1] * 9 + [3]
    assert table.read().select("id", "day").exceptAll(rows).isEmpty() and table.read().count() == 5000
    # Without adaptive execution, as in streams.
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_days(_facts(spark, range(1, 21), 1.0).withColumn("day", F.to_date("ts")), f"{folder}/d")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert len(glob.glob(f"{folder}/d/day=*/*.parquet")) == 20


def test_versions_keep_every_row_once(spark):
    folder = _new_folder()
    table = VersionedTable(spark, folder, "k", ["v"], kept=1)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v int")
    found = lambda t: sorted((r.k or "", r.v) for r in t.read().select("k", "v").collect())
    table.append(rows(("a/b:=c", 1), (None, 2)), "1", {"a/b:=c": "x"})
    before = table.read()
    table.append(rows(("a/b:=c", 3)), "2", {"a/b:=c": "y"})
    assert table.stamps == {"a/b:=c": "x,y", None: ""} and table.compact() == 1
    # A reader that began earlier still finds its files, and a new one the newest version.
    assert sorted(r.v for r in before.collect()) == [1, 2]
    again = VersionedTable(spark, folder, "k", ["v"])
    assert found(again) == [("", 2), ("a/b:=c", 1), ("a/b:=c", 3)] and again.note == "2"
    assert [r.v for r in again.read([None]).collect()] == [2] and again.read(["z"]) is None
    table.replace(None, ["a/b:=c", None])
    table.replace(rows(("z", 9)), [])
    table.replace(rows(("z", 8)), ["z"])
    assert found(table) == [("z", 8)]
    assert len(glob.glob(f"{folder}/data/*/_slot=*")) == 2  # the newest version, and one before


def test_files_stay_few_over_many_batches(spark):
    folder = _new_folder()
    table = VersionedTable(spark, folder, "k", ["v"], kept=2)
    for i in range(30):
        table.append(spark.range(i, i + 1).selectExpr("'file' as k", "id as v").coalesce(1))
        table.compact(8)
        assert len(table.pieces) <= 8
    assert sorted(r.v for r in table.read().collect()) == list(range(30))
    assert len(glob.glob(f"{folder}/data/*/*/*.parquet")) <= 24
    assert len(glob.glob(f"{folder}/log/version=*")) <= 4


def test_only_changed_days_of_the_hourly_table_are_made_anew(spark):
    path = f"{_new_folder()}/square_traffic.parquet"
    write_days(_facts(spark, range(1, 6), 1.0).withColumn("day", F.to_date("ts")), path)
    assert hourly.read_hourly(spark, path) is None
    assert len(hourly.refresh_hourly(spark, path)) == 5 and hourly.refresh_hourly(spark, path) == []
    before = {p.value: p.folder for p in hourly.saved_hourly(spark, path).pieces}
    news = _facts(spark, [3], 7.0, 1).unionByName(_facts(spark, [4], 1.0, 1))  # day 4 stays as it is
    ingest.merge_by_day(spark, path, news, ["square_id", "ts"], True, f"{_new_folder()}/s")
    assert hourly.read_hourly(spark, path) is None  # out of date, so jobs use the history
    assert hourly.refresh_hourly(spark, path) == ["2031-10-03"]
    after = {p.value: p.folder for p in hourly.saved_hourly(spark, path).pieces}
    assert {d for d in after if after[d] != before[d]} == {"2031-10-03"}
    assert hourly.read_hourly(spark, path).where("internet = 7").count() == 2


def test_hourly_jobs_give_the_same_rows_from_the_saved_table(spark, sf001):
    data = _new_folder()
    spark.read.parquet(f"{sf001}/square_traffic.parquet").write.parquet(
        f"{data}/square_traffic.parquet")
    ask = [ex.iqr_anomalies, ex.rolling_stats_hourly, lambda s, d: ex.hourly(s, d, "2031-10-20")]
    made = [sorted(map(str, job(spark, data).collect())) for job in ask]
    ex.hourly_resample(spark, data)
    plans = [job(spark, data) for job in ask]
    assert all("gridcast/hourly" in df.inputFiles()[0] for df in plans)
    assert [sorted(map(str, df.collect())) for df in plans] == made


def test_continuous_ingest_merges_the_pieces_of_a_file(spark, sf001):
    data, folder = _new_folder(), _new_folder()
    for name in ("landing_files", "landing_b"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    a = spark.read.parquet(f"{sf001}/landing_a.parquet").where("source_file like '%11-0%'")
    for k in range(4):
        a.where(F.pmod(F.xxhash64("line_no"), F.lit(4)) == k).write.mode("append").parquet(
            f"{data}/landing_a.parquet")
        jobs.stream_ingest_landing(spark, data, folder)
    landed = jobs.landed_store(spark, folder)
    assert max(map(len, [[p for p in landed.pieces if p.value == v] for v in landed.stamps])) == 4
    found = jobs.compact_landed_history(spark, data, folder)
    assert {r.n_files for r in found.collect()} == {1}
    landed = jobs.landed_store(spark, folder)
    assert len(landed.pieces) == len(landed.stamps)
    assert landed.read().where("layout = 'A'").count() == a.count()
    assert found.agg(F.sum("n_rows")).first()[0] == ingest.ingest_landing(spark, data).count()


def test_a_second_study_finds_its_place(spark, sf001, monkeypatch):
    monkeypatch.setattr(study, "MODELS", {k: study.MODELS[k] for k in ["mlp_shallow"]})
    base = _new_folder()
    runs, places = [], []
    for _ in range(2):
        runs.append(sorted(map(str, study.run_whole_study(spark, sf001, base).collect())))
        places.append(study.latest_study(spark, sf001, base))
    assert runs[0] == runs[1] and len(runs[0]) == 6 and places[0] != places[1]
    assert ex.square_totals(spark, places[1]).count() == spark.read.parquet(
        f"{places[1]}/totals.parquet").count()
