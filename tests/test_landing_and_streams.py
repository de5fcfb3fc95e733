"""Raw CSV landing files, restarts of ingest and streams, and partitioning invariance."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcast.operators import explore, series
from gridcast.plans import ingest
from gridcast.plans.exploration import history
from gridcast.sources import landing

# Landed files invented for the tests: two layouts, a parsed copy, a file lacking a
# needed column, a file with reordered columns and a byte-order mark, and a header-only file.
FILES = {
    "sms-call-internet-mi-2013-11-01.csv":
        "datetime,CellID,countrycode,internet\n"
        "2013-11-01 00:00:00,1,0,10.5\n"
        "2013-11-01 00:00:00,1,39,99.0\n"
        "2013-11-01 00:10:00,1,0,\n"
        "2013-11-01 00:00:00,2,0,4.0\n",
    "sms-call-internet-mi-2013-12-01.csv":
        "SquareID,Timestamp,InternetTraffic\r\n"
        "1,1385856000000,7.5\r\n"
        "1,1385856000000,7.5\r\n"
        "2,1385856000000,\r\n",
    "sms-call-internet-mi-2013-11-01_parsed.csv":
        "datetime,CellID,countrycode,internet\n2013-11-01 00:00:00,1,0,555.0\n",
    "sms-call-internet-mi-2013-11-02.csv":
        "datetime,CellID,countrycode\n2013-11-02 00:00:00,1,0\n",
    "sms-call-internet-mi-2013-11-03.csv":
        "﻿CellID,internet,datetime,countrycode\n3,2.5,2013-11-03T00:00:00,0\n",
    "sms-call-internet-mi-2013-12-02.csv": "SquareID,Timestamp,InternetTraffic\n",
}


@pytest.fixture(scope="module")
def landing_dir():
    d = tempfile.mkdtemp(prefix="run-")
    for name, text in FILES.items():
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return d


def test_raw_csv_ingest(spark, landing_dir):
    catalog, a, b = landing.read_landing_folder(spark, landing_dir)
    state = tempfile.mkdtemp(prefix="run-") + "/state"
    ingest.ingest_run(spark, catalog, a, b, state)
    facts = ingest.ingested_facts(spark, state)
    rows = {(r["square_id"], r["ts"]): r["internet"] for r in facts.collect()}
    assert rows == {
        (1, dt.datetime(2013, 11, 1, 0, 0)): 10.5, (1, dt.datetime(2013, 11, 1, 0, 10)): 0.0,
        (2, dt.datetime(2013, 11, 1, 0, 0)): 4.0, (1, dt.datetime(2013, 12, 1, 0, 0)): 7.5,
        (2, dt.datetime(2013, 12, 1, 0, 0)): None, (3, dt.datetime(2013, 11, 3, 0, 0)): 2.5}
    log = {r["file_name"]: r["status"] for r in spark.read.parquet(f"{state}/log").collect()}
    assert log["sms-call-internet-mi-2013-11-01_parsed.csv"] == "excluded"
    assert log["sms-call-internet-mi-2013-11-02.csv"] == "skipped"
    assert log["sms-call-internet-mi-2013-12-02.csv"] == "loaded"
    q = explore.quality_report(facts.where("ts < '2013-11-02'").unionByName(
        facts.where("ts >= '2013-12-01'"))).first()
    assert (q["n_rows"], q["n_squares"], q["null_internet"], q["days"]) == (5, 2, 1, 31)
    totals = {r["square_id"]: r["total"] for r in series.series_totals(facts).collect()}
    assert totals[1] == 18.0 and totals[2] == 4.0


def test_restart_repeats_nothing(spark, landing_dir):
    catalog, a, b = landing.read_landing_folder(spark, landing_dir)
    state = tempfile.mkdtemp(prefix="run-") + "/state"
    ingest.ingest_run(spark, catalog, a, b, state)
    before = sorted(ingest.ingested_facts(spark, state).collect())
    counts = ingest.ingest_run(spark, catalog, a, b, state, require_loaded=False)
    assert counts["files"] == 0
    assert sorted(ingest.ingested_facts(spark, state).collect()) == before


def test_no_usable_file_stops(spark):
    d = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(d, "sms-call-internet-mi-2013-11-05.csv"), "w") as f:
        f.write("datetime,CellID\n2013-11-05 00:00:00,1\n")
    catalog, a, b = landing.read_landing_folder(spark, d)
    with pytest.raises(ingest.NoUsableFiles):
        ingest.ingest_run(spark, catalog, a, b, tempfile.mkdtemp(prefix="run-") + "/s")


def test_merge_is_idempotent(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    hist = history(spark, sf001)
    hist.withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(f"{folder}/h")
    new = ingest.ingest_landing(spark, sf001)
    first = ingest.merge_by_day(spark, f"{folder}/h", new, ["square_id", "ts"], True, f"{folder}/s1")
    snap = sorted(spark.read.parquet(f"{folder}/h").select("square_id", "ts", "internet").collect())
    second = ingest.merge_by_day(spark, f"{folder}/h", new, ["square_id", "ts"], True, f"{folder}/s2")
    again = sorted(spark.read.parquet(f"{folder}/h").select("square_id", "ts", "internet").collect())
    assert first["inserted"] > 0 and second["inserted"] == 0
    assert second["updated"] == first["inserted"] + first["updated"]
    assert _nan_free(snap) == _nan_free(again)


def _nan_free(rows):
    return [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


def test_stream_restart_does_not_double_count(spark, sf001):
    from gridcast.streaming import jobs
    folder = tempfile.mkdtemp(prefix="run-")
    totals = (jobs._stream(spark, sf001, "square_traffic").groupBy("square_id")
              .agg(F.count(F.lit(1)).alias("n_rows")))

    def run():
        jobs._run(totals.writeStream.outputMode("update")
                  .foreachBatch(jobs._snapshot_upsert(f"{folder}/t", ["square_id"])), folder)
        return sorted(tuple(r) for r in jobs._latest(spark, f"{folder}/t").collect())

    first = run()
    assert run() == first
    expected = sorted(tuple(r) for r in history(spark, sf001).groupBy("square_id").count().collect())
    assert first == expected


def test_results_do_not_depend_on_partitioning(spark, sf001):
    facts = history(spark, sf001)
    a = sorted(series.hourly_series(facts).collect())
    b = sorted(series.hourly_series(facts.repartition(13, "ts")).collect())
    assert a == b
    ra = sorted(series.ranked_totals(facts).collect())
    rb = sorted(series.ranked_totals(facts.repartition(3)).collect())
    assert ra == rb


def test_results_do_not_depend_on_session_zone(spark, sf001):
    from gridcast.plans import features as fe
    jobs = [fe.time_split, ingest.read_layout_b, ingest.ingest_landing_incremental]
    base = [sorted(_nan_free(j(spark, sf001).collect())) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [sorted(_nan_free(j(spark, sf001).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == other


def test_alert_stream_restart_repeats_no_alert(spark, sf001):
    from gridcast.streaming import jobs
    folder = tempfile.mkdtemp(prefix="run-")
    first = sorted(_nan_free(jobs.stream_anomaly_alerts(spark, sf001, folder).collect()))
    again = sorted(_nan_free(jobs.stream_anomaly_alerts(spark, sf001, folder).collect()))
    assert first == again
    keys = [(r[0], r[1]) for r in again]
    assert len(keys) == len(set(keys))
    means = sorted(_nan_free(jobs.stream_hourly_means(spark, sf001, folder + "/m").collect()))
    assert sorted(_nan_free(jobs.stream_hourly_means(spark, sf001, folder + "/m").collect())) == means


def test_stream_ingest_of_files_in_pieces_and_resumed(spark, sf001):
    """Landed files spread over several table files, a bad row coming last, and a restart."""
    from gridcast.streaming import jobs
    data = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{sf001}/landing_files.parquet").write.parquet(f"{data}/landing_files.parquet")
    a = spark.read.parquet(f"{sf001}/landing_a.parquet")
    b = spark.read.parquet(f"{sf001}/landing_b.parquet")
    part = F.pmod(F.xxhash64("line_no"), F.lit(3))
    for k in (0, 1):
        a.where(part == k).write.mode("append").parquet(f"{data}/landing_a.parquet")
    b.repartition(4).write.parquet(f"{data}/landing_b.parquet")
    folder = tempfile.mkdtemp(prefix="run-") + "/stream"
    first = jobs.stream_ingest_landing(spark, data, folder).count()
    # Made up for the test: a home-network row without a square, in a file loaded before.
    name = a.where("countrycode = 0 AND source_file LIKE '%2031-11-05.csv'").first()["source_file"]
    bad = a.where((F.col("source_file") == name) & (F.col("countrycode") == 0)).limit(1).withColumns(
        {"cellid": F.lit(None).cast("bigint"), "line_no": F.lit(10 ** 9).cast("bigint")})
    a.where(part == 2).unionByName(bad).write.mode("append").parquet(f"{data}/landing_a.parquet")
    found = jobs.stream_ingest_landing(spark, data, folder)
    whole = ingest.ingest_landing(spark, data)
    assert 0 < first and found.count() == whole.count()
    assert found.exceptAll(whole).isEmpty()
    last = {}
    for r in spark.read.parquet(f"{folder}/reports").orderBy("batch").collect():
        last[r["file_name"]] = r["status"]
    assert last[name] == "skipped"


def test_merges_read_only_the_days_they_change(spark, monkeypatch):
    table = tempfile.mkdtemp(prefix="run-") + "/facts"
    rows = lambda days, v: spark.createDataFrame(
        [(1, dt.datetime(2031, 10, d), v) for d in days], "square_id bigint, ts timestamp_ntz, internet float")
    merge = lambda r, k: ingest.merge_by_day(spark, table, r, ["square_id", "ts"], True, f"{table}_{k}")
    merge(rows(range(1, 9), 1.0), 0)
    # A damaged file of another day is not read.
    day = f"{table}/day=2031-10-08"
    for name in os.listdir(day):
        with open(os.path.join(day, name), "wb") as f:
            f.write(b"damaged for the test")
    assert merge(rows([2, 3], 5.0), 1) == {"inserted": 0, "updated": 2}


def _history_in_files(spark, monkeypatch):
    """Rows of a history, and the folder of its table in seven files, each a batch of its own.

    An hour's values lie in several files, and every third batch merges changes.
    """
    from gridcast.streaming import jobs
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    monkeypatch.setattr(jobs, "MERGED", 3)
    data, start = tempfile.mkdtemp(prefix="run-"), dt.datetime(2031, 11, 1)
    rows = [(s, start + dt.timedelta(minutes=10 * k), float((7 * k + s) % 11 + 90 * (k == 200)))
            for s in range(1, 5) for k in range(240)]
    table = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet float")
    for k in range(7):
        (table.where(F.pmod(F.xxhash64("square_id", "ts"), F.lit(7)) == k).coalesce(1)
         .write.mode("append").parquet(f"{data}/square_traffic.parquet"))
    return rows, data


def test_hourly_stream_writes_only_what_a_batch_changed(spark, monkeypatch):
    from gridcast.streaming import jobs
    _, data = _history_in_files(spark, monkeypatch)
    folder = tempfile.mkdtemp(prefix="run-")
    found = jobs.stream_hourly_means(spark, data, folder)
    whole = series.hourly_series(history(spark, data)).select(found.columns)
    assert sorted(found.collect()) == sorted(whole.collect())
    batches = {n: spark.read.parquet(f"{folder}/hourly/v{n}").select("_batch").distinct().count()
               for n in range(1, 8)}
    assert {n for n, k in batches.items() if k > 1} == {3, 6}
    assert jobs._folders(7) == [7, 6, 3]


def test_alert_stream_of_many_batches(spark, monkeypatch):
    """Hours that look abnormal until all their values are there raise no alert in the end."""
    from gridcast.streaming import jobs
    _, data = _history_in_files(spark, monkeypatch)
    folder = tempfile.mkdtemp(prefix="run-")
    alerts = jobs.stream_anomaly_alerts(spark, data, folder).collect()
    assert sorted((r["square_id"], r["ts"]) for r in alerts) == [
        (s, dt.datetime(2031, 11, 2, 9)) for s in range(1, 5)]
    last = spark.read.parquet(f"{folder}/checked/v7")
    assert [r[0] for r in last.select("_batch").distinct().collect()] == [7]


def test_square_totals_stream_of_many_batches(spark, monkeypatch):
    from gridcast.streaming import jobs
    rows, data = _history_in_files(spark, monkeypatch)
    batches, upsert = [], jobs._snapshot_upsert
    monkeypatch.setattr(jobs, "_snapshot_upsert", lambda *a: lambda batch, n: (
        batches.append(n), upsert(*a)(batch, n)))
    read = lambda: {r["square_id"]: (r["total"], r["n_rows"])
                    for r in jobs.stream_square_totals(spark, data).collect()}
    wanted = {s: (sum(r[2] for r in rows if r[0] == s), 240) for s in range(1, 5)}
    assert read() == wanted and len(batches) == 7
    # Small files share a batch.
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1 << 20)
    assert read() == wanted and len(batches) == 8
