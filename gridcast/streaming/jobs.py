"""Structured Streaming jobs over the history and the landing tables.

Each job reads its input with ``readStream`` (file source, checkpointed in
the shared work folder) and maintains its result table with keyed upserts in
``foreachBatch``. A replayed micro-batch rewrites the same keys with the same
values, so a restart from the checkpoint neither double counts nor repeats
alerts. A micro-batch writes what it changed, not the whole table, so the work
of a stream grows with its input. Aggregations run in update mode without a watermark: state keeps
every key, so no late row is dropped. The jobs here run with an
``availableNow`` trigger (process what has landed, then stop); the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import clean_value, epoch_ms_to_wall_time, floor_time
from gridcast.operators import anomalies, features, series
from gridcast.plans import ingest
from gridcast.plans.exploration import CLEAN_SQL, HOURLY_CTE
from gridcast.plans.features import TEST_START
from gridcast.session import run_dir
from gridcast.sources import landing
from gridcast.sources.history import read_table, table_path
from gridcast.sources.versions import VersionedTable


BATCH_BYTES = 256 << 20  # of history files in one micro-batch
MERGED = 16  # batches whose changes are merged into one folder, as are so many merged ones


def _stream(spark: SparkSession, data_dir: str, name: str,
            max_files: int | None = None) -> DataFrame:
    """A table as a stream, in micro-batches of ``max_files`` files or else of BATCH_BYTES."""
    schema = read_table(spark, data_dir, name).schema
    most = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    # The file source lists folders; a table stored as one file is matched by a glob that
    # names exactly that file (or folder), so either layout streams the same way.
    path = table_path(data_dir, name)
    return spark.readStream.schema(schema).option(*most).parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query_builder, folder: str) -> None:
    q = query_builder.option("checkpointLocation", f"{folder}/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _span(n: int) -> int:
    """How many batches the folder of the ``n``-th one covers: itself and those before it."""
    span = 1
    while n % (span * MERGED) == 0:
        span *= MERGED
    return span


def _folders(last: int, after: int = 0) -> list[int]:
    """The batches whose folders cover all from ``after`` + 1 to ``last``."""
    found = []
    while last > after:
        found.append(last)
        last -= _span(last)
    return found


def _newest(spark: SparkSession, table: str, key: list[str], batches: list[int],
            more: DataFrame | None = None) -> DataFrame:
    """The latest row of each key in the folders of ``batches`` and in ``more``."""
    rows = spark.read.parquet(*[f"{table}/v{n}" for n in batches])
    if more is None and len(batches) == 1:
        return rows
    rows = rows if more is None else rows.unionByName(more)
    values = F.struct(*[c for c in rows.columns if c not in key])
    return (rows.groupBy(*key).agg(F.max_by(values, "_batch").alias("_row"))
            .select(*key, "_row.*"))


def _snapshot_upsert(table: str, key: list[str]):
    """foreachBatch sink for a keyed table, stored as the rows that each batch changed.

    Every MERGED-th batch merges the changes since the last merge, and every MERGED-th merge
    those merges. So a row is rewritten few times and a reader opens few folders, however many
    batches there are.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, batch_id + 1
        rows = batch.withColumn("_batch", F.lit(n).cast("long"))
        if older := _folders(n - 1, n - _span(n)):
            rows = _newest(spark, table, key, older, rows)
        rows.write.mode("overwrite").parquet(f"{table}/v{n}")
        spark.createDataFrame([(n, key)], "v long, key array<string>").coalesce(1).write \
            .mode("overwrite").parquet(f"{table}/_latest")
    return sink


def _latest(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a table that :func:`_snapshot_upsert` keeps."""
    n, key = spark.read.parquet(f"{table}/_latest").first()
    return _newest(spark, table, key, _folders(n)).drop("_batch")


def stream_square_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total and row count per square while the history streams in."""
    folder = run_dir(spark, "stream_square_totals")
    totals = (_stream(spark, data_dir, "square_traffic").groupBy("square_id")
              .agg(F.coalesce(F.sum(clean_value("internet")), F.lit(0.0)).alias("total"),
                   F.count(F.lit(1)).alias("n_rows")))
    _run(totals.writeStream.outputMode("update")
         .foreachBatch(_snapshot_upsert(f"{folder}/totals", ["square_id"])), folder)
    return _latest(spark, f"{folder}/totals")


def _hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    v = clean_value("internet")
    return (_stream(spark, data_dir, "square_traffic")
            .groupBy("square_id", floor_time("ts", "1 hour").alias("ts"))
            .agg(F.avg(v).alias("internet"), F.count(v).alias("n_values")))


def stream_hourly_means(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly means per square kept current as the history streams in.

    ``folder`` holds the checkpoint and the result; reusing it resumes the stream.
    """
    folder = folder or run_dir(spark, "stream_hourly_means")
    _run(_hourly_stream(spark, data_dir).writeStream.outputMode("update")
         .foreachBatch(_snapshot_upsert(f"{folder}/hourly", ["square_id", "ts"])), folder)
    return (_latest(spark, f"{folder}/hourly").where(F.col("n_values") > 0)
            .select("square_id", "ts", "internet", "n_values"))


def stream_anomaly_alerts(spark: SparkSession, data_dir: str,
                          folder: str | None = None) -> DataFrame:
    """Hourly values after the forecast origin outside fences learned on training hours.

    Fences come from a batch pass over the training hours. Each micro-batch
    checks exactly the hours whose means it changed; the table of checked hours
    is keyed by (square_id, ts), so a replay repeats no alert and an hour whose
    mean moves back inside loses its alert.
    ``folder`` holds the checkpoint and the result; reusing it resumes the stream.
    """
    folder = folder or run_dir(spark, "stream_anomaly_alerts")
    hist = read_table(spark, data_dir, "square_traffic")
    train = series.series_values(hist).where(F.col("ts") < features._ts(TEST_START))
    fences = anomalies.iqr_fences(train).select("square_id", "lower_fence", "upper_fence")
    fences = fences.persist()
    upsert = _snapshot_upsert(f"{folder}/checked", ["square_id", "ts"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where((F.col("ts") >= features._ts(TEST_START)) & (F.col("n_values") > 0))
        outside = ((F.col("internet") < F.col("lower_fence"))
                   | (F.col("internet") > F.col("upper_fence")))
        upsert(changed.join(fences, "square_id").select(
            "square_id", "ts", "internet", "lower_fence", "upper_fence",
            outside.alias("is_alert")), batch_id)

    _run(_hourly_stream(spark, data_dir).writeStream.outputMode("update").foreachBatch(sink),
         folder)
    fences.unpersist()
    return _latest(spark, f"{folder}/checked").where("is_alert").drop("is_alert")


LANDED = {"A": ["datetime", "cellid", "countrycode", "internet"],
          "B": ["squareid", "epoch_ms", "internettraffic"]}


MOST_PIECES = 8  # pieces of a landed file that are kept apart before they are merged


def landed_store(spark: SparkSession, folder: str) -> VersionedTable:
    """All landed rows that a continuous ingest into ``folder`` has taken in, by file."""
    return VersionedTable(spark, f"{folder}/landed", "source_file", ["line_no"])


def fact_store(spark: SparkSession, folder: str) -> VersionedTable:
    """The fact table of a continuous ingest into ``folder``, by day."""
    return VersionedTable(spark, f"{folder}/facts", "day", ["square_id", "ts"])


def stream_ingest_landing(spark: SparkSession, data_dir: str,
                          folder: str | None = None) -> DataFrame:
    """Landed rows of both layouts ingested as they arrive, ending equal to the batch ingest.

    Rows may come in any order, and those of one file in several pieces. Each micro-batch
    stores its rows by file, then derives anew the days that its files touch, from all rows
    that have landed for these days. So a bad row that comes late still takes back its whole
    file, and a replayed batch changes nothing. Each batch also reports on its files.
    ``folder`` holds the checkpoint and the tables; reusing it resumes the stream.

    Both tables stay quick to read however many batches there are: a day is written as a whole,
    and a file's pieces are merged once there are more than MOST_PIECES.
    """
    folder = folder or run_dir(spark, "stream_ingest_landing")
    raw = [_stream(spark, data_dir, f"landing_{k.lower()}", 64)
           .select(F.lit(k).alias("layout"), "source_file", "line_no", *names)
           for k, names in LANDED.items()]
    landed, facts = landed_store(spark, folder), fact_store(spark, folder)
    day = F.to_date(F.coalesce(landing.parse_datetime_text("datetime"),
                               epoch_ms_to_wall_time("epoch_ms")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # A few days for each file of the batch.
        own = {r[0]: ",".join(sorted(map(str, r[1]))) for r in batch.groupBy("source_file").agg(
            F.collect_set(day)).collect()}
        if landed.note is None or int(landed.note) < batch_id:
            landed.append(batch, str(batch_id), own)
        landed.compact(MOST_PIECES)
        batch.unpersist()
        _derive_days(spark, read_table(spark, data_dir, "landing_files"), landed, facts, set(own),
                     f"{folder}/reports/batch={batch_id}")

    _run(raw[0].unionByName(raw[1], allowMissingColumns=True).writeStream.foreachBatch(sink),
         folder)
    found = facts.read()
    if found is None:
        return spark.createDataFrame([], "square_id bigint, ts timestamp_ntz, internet float")
    return found.select(*ingest.FACT_COLUMNS)


def _derive_days(spark: SparkSession, catalog: DataFrame, landed: VersionedTable,
                 facts: VersionedTable, own: set[str], report: str) -> None:
    """Make the fact table's days anew that the files ``own`` touch, and report on these files."""
    days_of = {f: set(days.split(",")) - {""} for f, days in landed.stamps.items()}
    days = set().union(*[days_of[f] for f in own])

    def rows_of(names: set[str]) -> list[DataFrame]:
        found = landed.read(names)
        return [found.where(F.col("layout") == k).select("source_file", "line_no", *columns)
                for k, columns in LANDED.items()]

    if days:
        _, a, b = ingest.normalized(catalog, *rows_of({f for f, d in days_of.items() if d & days}))
        rows = (landing.dedup(landing.union_sources(a, b)).select(*ingest.FACT_COLUMNS)
                .withColumn("day", F.to_date("ts")))
        wanted = spark.createDataFrame([(d,) for d in days], "day string").select(
            F.col("day").cast("date"))
        facts.replace(rows.join(F.broadcast(wanted), "day", "left_semi"), days)
    if own:
        names = spark.createDataFrame([(f,) for f in own], "file_name string")
        profile = landing.profile_catalog(catalog.join(names, "file_name", "left_semi"))
        (landing.file_report(profile, *rows_of(own)).coalesce(1).write.mode("overwrite")
         .parquet(report))


def compact_landed_history(spark: SparkSession, data_dir: str,
                           folder: str | None = None) -> DataFrame:
    """Take in landed files as a stream and keep its tables in few files; one row for each day.

    Merges the last pieces of landed files at the end. ``n_files`` counts the data files that hold
    a day's rows of the fact table, and ``total`` leaves out missing values.
    """
    folder = folder or run_dir(spark, "compact_landed_history")
    stream_ingest_landing(spark, data_dir, folder)
    landed_store(spark, folder).compact()
    facts = fact_store(spark, folder)
    facts.compact()
    found = facts.read()
    if found is None:
        return spark.createDataFrame([], "day date, n_rows bigint, n_squares bigint, total double, "
                                         "n_files bigint")
    return found.groupBy("day").agg(
        F.count("*").alias("n_rows"), F.count_distinct("square_id").alias("n_squares"),
        F.coalesce(F.sum(clean_value("internet")), F.lit(0.0)).alias("total"),
        F.count_distinct("_metadata.file_path").alias("n_files"))


# --- reference SQL --------------------------------------------------------------------
def _sql():
    totals = f"""SELECT square_id, coalesce(sum({CLEAN_SQL}), 0)::DOUBLE AS total, count(*) AS n_rows
FROM square_traffic GROUP BY square_id"""
    alerts = f"""WITH {HOURLY_CTE},
f AS (SELECT square_id, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
      FROM (SELECT square_id, quantile_cont(internet, 0.25) AS q1, quantile_cont(internet, 0.75) AS q3
            FROM hourly WHERE ts < TIMESTAMP '{TEST_START}' GROUP BY 1))
SELECT h.square_id, h.ts, h.internet, f.lower_fence, f.upper_fence FROM hourly h JOIN f USING (square_id)
WHERE h.ts >= TIMESTAMP '{TEST_START}' AND (h.internet < f.lower_fence OR h.internet > f.upper_fence)"""
    return totals, alerts


COMPACT_LANDED_HISTORY_SQL = f"""WITH facts AS ({ingest.INGEST_LANDING_SQL})
SELECT ts::DATE AS day, count(*) AS n_rows, count(DISTINCT square_id) AS n_squares,
  coalesce(sum({CLEAN_SQL}), 0)::DOUBLE AS total, ceil(count(*) / 5000000)::BIGINT AS n_files
FROM facts GROUP BY 1"""
STREAM_SQUARE_TOTALS_SQL, STREAM_ANOMALY_ALERTS_SQL = _sql()
