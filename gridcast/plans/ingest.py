"""Ingest jobs: landed raw rows to the fact table, reports, restarts and upserts.

State of an ingest lives in one folder: ``facts`` (the deduplicated table,
partitioned by day, keeping each row's precedence columns so later runs can
merge with the same rule) and ``log`` (one row per processed file and run).
A run skips files already in the log, so a restart after a stop neither loses
nor repeats rows; merging is idempotent because the precedence rule picks the
same row however often it is offered.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.functions.columns import clean_value
from gridcast.operators.explore import quality_report
from gridcast.plans import hourly
from gridcast.plans.exploration import CLEAN_SQL, _quality_sql
from gridcast.session import run_dir
from gridcast.sources import landing
from gridcast.sources.history import (read_table, write_days, write_parquet, write_report)

FACT_COLUMNS = ["square_id", "ts", "internet"]
STATE_COLUMNS = FACT_COLUMNS + ["layout", "source_file", "line_no"]


class NoUsableFiles(RuntimeError):
    """Raised when an ingest finds no file it can load."""


def landing_tables(spark: SparkSession, data_dir: str):
    """The landing catalog and the landed rows of both layouts."""
    return (read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "landing_a"),
            read_table(spark, data_dir, "landing_b"))


def normalized(catalog: DataFrame, rows_a: DataFrame, rows_b: DataFrame):
    """Catalog profile and both layouts' rows in the fact schema."""
    profile = landing.profile_catalog(catalog)
    return (profile, landing.normalize_layout_a(rows_a, profile),
            landing.normalize_layout_b(rows_b, profile))


# --- step queries ---------------------------------------------------------------------
def read_layout_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout A rows of usable files in the fact schema, repeats kept."""
    catalog, a, _ = landing_tables(spark, data_dir)
    return landing.normalize_layout_a(a, landing.profile_catalog(catalog))


def read_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout B rows of usable files in the fact schema, repeats kept."""
    catalog, _, b = landing_tables(spark, data_dir)
    return landing.normalize_layout_b(b, landing.profile_catalog(catalog))


def union_landing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts' normalised rows in one table, nothing removed."""
    catalog, a, b = landing_tables(spark, data_dir)
    _, na, nb = normalized(catalog, a, b)
    return landing.union_sources(na, nb)


def dedup_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per square and interval by the landing precedence."""
    return landing.dedup(union_landing_sources(spark, data_dir)).select(
        "square_id", "ts", "internet", "source_file", "n_dropped")


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued file: loaded, skipped or excluded, with reason and counts."""
    catalog, a, b = landing_tables(spark, data_dir)
    return landing.file_report(landing.profile_catalog(catalog), a, b)


def profile_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-drift audit: each file's columns, layout and first line."""
    catalog, a, b = landing_tables(spark, data_dir)
    return landing.profile_report(landing.profile_catalog(catalog), a, b)


# --- runs with state ------------------------------------------------------------------
def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_by_day(spark: SparkSession, table: str, updates: DataFrame, key: list[str],
                 prefer_updates: bool, staging: str) -> dict:
    """Upsert ``updates`` into the day-partitioned Parquet ``table``.

    Only the days present in ``updates`` are rewritten (dynamic partition
    overwrite) and read: the days, one value per calendar day, become a filter on
    the partition column. With ``prefer_updates`` an update
    replaces the stored row of its key; otherwise both compete by
    :func:`landing.precedence`. The merged days are staged first because a
    job cannot overwrite the partitions it reads. Returns inserted and
    updated key counts.
    """
    updates = updates.withColumn("day", F.to_date("ts")).persist()
    days = [r["day"] for r in updates.select("day").distinct().collect()]
    current = _read_or_none(spark, table)
    merged, updated = updates, 0
    if days and current is not None:
        old = current.where(F.col("day").isin(days))
        updated = updates.select(*key).distinct().join(old, key, "left_semi").count()
        merged = (old.join(updates, key, "left_anti") if prefer_updates else old).unionByName(updates)
    counts = {"inserted": updates.select(*key).distinct().count() - updated, "updated": updated}
    if days:
        merged = merged if prefer_updates else _precedence_dedup(merged, key)
        write_days(write_parquet(merged, staging), table, key[1], key[0], "overwrite")
    updates.unpersist()
    return counts


def _precedence_dedup(rows: DataFrame, key: list[str]) -> DataFrame:
    best = F.min_by(F.struct(*[c for c in rows.columns if c not in key]), landing.precedence())
    return rows.groupBy(*key).agg(best.alias("_b")).select(*key, "_b.*")


def ingest_run(spark: SparkSession, catalog: DataFrame, rows_a: DataFrame, rows_b: DataFrame,
               state: str, landed_before: dt.datetime | None = None,
               require_loaded: bool = True, record: str | None = None) -> dict:
    """One ingest run into ``state``: new files only, merged by precedence.

    Files already in ``state/log`` are skipped; with ``landed_before`` only
    files landed earlier are taken. Writes the per-file report into the log
    and returns counts. Raises :class:`NoUsableFiles` when the run loads no
    file and ``require_loaded`` is set.
    """
    run_id = uuid.uuid4().hex
    log = _read_or_none(spark, f"{state}/log")
    todo = catalog
    if landed_before is not None:
        todo = todo.where(F.col("landed_at") < F.lit(landed_before.isoformat(sep=" "))
                          .cast("timestamp_ntz"))
    if log is not None:
        todo = todo.join(log.select("file_name"), "file_name", "left_anti")
    names = todo.select(F.col("file_name").alias("source_file"))
    a, b = landing.in_files(rows_a, names), landing.in_files(rows_b, names)
    profile, na, nb = normalized(todo, a, b)
    report = landing.file_report(profile, a, b).withColumn("run_id", F.lit(record or run_id))
    report = report.persist()
    n_loaded = report.where("status = 'loaded'").count()
    if n_loaded == 0 and require_loaded and report.count() > 0:
        report.unpersist()
        raise NoUsableFiles("no landed file could be loaded")
    rows = landing.union_sources(na, nb).select(*STATE_COLUMNS)
    counts = {"files": report.count(), "loaded": n_loaded}
    if n_loaded:
        rows = rows.persist()
        counts.update(merge_by_day(spark, f"{state}/facts", rows, ["square_id", "ts"],
                                   prefer_updates=False, staging=f"{state}/staging/{run_id}"))
        rows.unpersist()
    # The log is appended last: a stop before this point repeats the run, which the
    # precedence merge absorbs without duplicates.
    report.write.mode("append").parquet(f"{state}/log")
    report.unpersist()
    return counts


def ingested_facts(spark: SparkSession, state: str) -> DataFrame:
    """The fact table of an ingest state; empty when no loaded file carried rows."""
    facts = _read_or_none(spark, f"{state}/facts")
    if facts is None:
        return spark.createDataFrame([], "square_id bigint, ts timestamp_ntz, internet float")
    return facts.select(*FACT_COLUMNS)


def ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed files to one deduplicated fact table, with file and quality reports."""
    catalog, a, b = landing_tables(spark, data_dir)
    state = run_dir(spark, "ingest_landing")
    ingest_run(spark, catalog, a, b, state)
    facts = ingested_facts(spark, state)
    write_report(spark.read.parquet(f"{state}/log"), f"{state}/file_report_csv", ["file_name"])
    quality_report(facts).write.parquet(f"{state}/quality_report")
    return facts


def ingest_landing_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs split by landing time, as after a stop; ends equal to one full run.

    A single run may find nothing loadable (a restart with no new usable file);
    as in one full run, the ingest stops with an error only when no file loaded
    in any run.
    """
    catalog, a, b = landing_tables(spark, data_dir)
    state = run_dir(spark, "ingest_landing_incremental")
    ingest_run(spark, catalog, a, b, state, landed_before=dt.datetime(2031, 11, 15),
               require_loaded=False)
    ingest_run(spark, catalog, a, b, state, require_loaded=False)
    if spark.read.parquet(f"{state}/log").where("status = 'loaded'").isEmpty():
        raise NoUsableFiles("no landed file could be loaded")
    return ingested_facts(spark, state)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary of the ingested fact table."""
    return quality_report(ingest_landing(spark, data_dir))


def copy_history(spark: SparkSession, data_dir: str, table: str) -> str:
    """Copy the history of ``data_dir`` to a new day-partitioned ``table``; returns its path."""
    hist = read_table(spark, data_dir, "square_traffic").select(*FACT_COLUMNS)
    write_days(hist.withColumn("day", F.to_date("ts")), table)
    return table


def merge_into_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert ingested rows into the day-partitioned history ``table`` in place.

    Ingested rows replace stored rows of the same (square_id, ts). Without ``table``
    the history of ``data_dir`` is first copied into such a table. Inserted and
    updated counts are written to the run's folder.
    """
    folder = run_dir(spark, "merge_into_history")
    if table is None:
        table = copy_history(spark, data_dir, f"{folder}/history")
    new = ingest_landing(spark, data_dir)
    counts = merge_by_day(spark, table, new, ["square_id", "ts"],
                          prefer_updates=True, staging=f"{folder}/staging")
    spark.createDataFrame([counts]).write.parquet(f"{folder}/merge_report")
    return spark.read.parquet(table).select(*FACT_COLUMNS)


def refresh_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into a copy of the history and bring its hourly table up to date.

    Only days that the merge changed are made anew, for all squares; ``refreshed`` marks them.
    """
    table = copy_history(spark, data_dir, f"{run_dir(spark, 'refresh_hourly_table')}/history")
    hourly.refresh_hourly(spark, table)
    merge_into_history(spark, data_dir, table)
    days = hourly.refresh_hourly(spark, table)
    return hourly.read_hourly(spark, table).withColumn(
        "refreshed", F.date_format("ts", "yyyy-MM-dd").isin(days))


def reconcile_landing_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a merge of the landed data would change in the history, day by day.

    Counts keys on either side and on both, values gained, lost and overwritten with zero,
    and totals over the keys that have a value on both sides.
    """
    def side(facts: DataFrame, name: str) -> DataFrame:
        return facts.select("square_id", "ts", clean_value("internet").alias(name),
                            F.lit(True).alias(f"in_{name}"))

    old = side(read_table(spark, data_dir, "square_traffic"), "history")
    new = side(ingest_landing(spark, data_dir), "landed")
    h, n = F.col("history"), F.col("landed")
    both = F.col("in_history") & F.col("in_landed")
    valued = h.isNotNull() & n.isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(valued, c.cast("double"))), F.lit(0.0))
    return (old.join(new, ["square_id", "ts"], "full").groupBy(F.to_date("ts").alias("day"))
            .agg(F.count("in_history").alias("n_history"), F.count("in_landed").alias("n_landed"),
                 F.count_if(both).alias("n_both"),
                 F.count_if(both & h.isNull() & n.isNotNull()).alias("n_gained"),
                 F.count_if(both & h.isNotNull() & n.isNull()).alias("n_lost"),
                 F.count_if(both & (h > 0) & (n == 0)).alias("n_zeroed"),
                 total(h).alias("total_history"), total(n).alias("total_landed")))


# --- reference SQL --------------------------------------------------------------------
PROFILE_CTE = r"""prof AS (
  SELECT file_name, header, landed_at, cols,
    CASE WHEN list_contains(cols, 'datetime') AND list_contains(cols, 'CellID') THEN 'A'
         WHEN list_contains(cols, 'SquareID') AND list_contains(cols, 'Timestamp') THEN 'B' END AS layout,
    file_name LIKE 'sms-call-internet-mi-%.csv' AND NOT contains(file_name, '_parsed') AS name_ok
  FROM (SELECT *, CASE WHEN header IS NULL THEN []::VARCHAR[] ELSE string_split(
          regexp_replace(regexp_replace(header, '^' || chr(65279), ''), '[\r ]+$', ''), ',') END AS cols
        FROM landing_files)),
okfiles AS (
  SELECT file_name, layout FROM prof WHERE name_ok AND (
    (layout = 'A' AND list_contains(cols, 'internet')) OR
    (layout = 'B' AND list_contains(cols, 'InternetTraffic'))))"""
NORM_CTE = r"""ra AS (
  SELECT source_file, line_no, cellid AS square_id,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(replace(datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
    coalesce(internet::FLOAT, 0::FLOAT) AS internet
  FROM landing_a WHERE countrycode = 0
    AND source_file IN (SELECT file_name FROM okfiles WHERE layout = 'A')),
na AS (SELECT * FROM ra WHERE source_file NOT IN
       (SELECT source_file FROM ra WHERE square_id IS NULL OR ts IS NULL)),
rb AS (
  SELECT source_file, line_no, squareid AS square_id, make_timestamp(epoch_ms * 1000) AS ts,
    internettraffic::FLOAT AS internet
  FROM landing_b WHERE source_file IN (SELECT file_name FROM okfiles WHERE layout = 'B')),
nb AS (SELECT * FROM rb WHERE source_file NOT IN
       (SELECT source_file FROM rb WHERE square_id IS NULL OR ts IS NULL)),
u AS (SELECT 'A' AS layout, * FROM na UNION ALL SELECT 'B' AS layout, * FROM nb),
d AS (SELECT square_id, ts, arg_min(internet, (layout, source_file, line_no)) AS internet,
        arg_min(source_file, (layout, source_file, line_no)) AS source_file, count(*) - 1 AS n_dropped
      FROM u GROUP BY 1, 2)"""
READ_LAYOUT_A_SQL = f"WITH {PROFILE_CTE}, {NORM_CTE} SELECT * FROM na"
READ_LAYOUT_B_SQL = f"WITH {PROFILE_CTE}, {NORM_CTE} SELECT * FROM nb"
UNION_LANDING_SOURCES_SQL = f"WITH {PROFILE_CTE}, {NORM_CTE} SELECT * FROM u"
DEDUP_INTERVALS_SQL = f"WITH {PROFILE_CTE}, {NORM_CTE} SELECT * FROM d"
INGEST_LANDING_SQL = f"WITH {PROFILE_CTE}, {NORM_CTE} SELECT square_id, ts, internet FROM d"
INGEST_LANDING_INCREMENTAL_SQL = INGEST_LANDING_SQL
INGEST_QUALITY_REPORT_SQL = (f"WITH {PROFILE_CTE}, {NORM_CTE}, facts AS "
                             f"(SELECT square_id, ts, internet FROM d) " + _quality_sql("facts"))
MERGE_INTO_HISTORY_SQL = f"""WITH {PROFILE_CTE}, {NORM_CTE}
SELECT square_id, ts, internet FROM d
UNION ALL
SELECT square_id, ts, internet FROM square_traffic h
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.square_id = h.square_id AND d.ts = h.ts)"""
REFRESH_HOURLY_TABLE_SQL = f"""WITH {PROFILE_CTE}, {NORM_CTE},
h AS (SELECT square_id, ts, {CLEAN_SQL} AS v FROM square_traffic),
n AS (SELECT square_id, ts, {CLEAN_SQL} AS v FROM d),
changed AS (SELECT DISTINCT n.ts::DATE AS day FROM n LEFT JOIN h USING (square_id, ts)
            WHERE h.square_id IS NULL OR n.v IS DISTINCT FROM h.v),
m AS (SELECT * FROM n UNION ALL SELECT * FROM h ANTI JOIN n USING (square_id, ts))
SELECT square_id, date_trunc('hour', ts) AS ts, avg(v) AS internet, count(v) AS n_values,
  date_trunc('hour', ts)::DATE IN (SELECT day FROM changed) AS refreshed
FROM m GROUP BY 1, 2 HAVING count(v) > 0"""
RECONCILE_LANDING_WITH_HISTORY_SQL = f"""WITH {PROFILE_CTE}, {NORM_CTE},
h AS (SELECT square_id, ts, true AS old,
        CASE WHEN lower(internet::VARCHAR) NOT LIKE '%nan%' THEN internet::DOUBLE END AS a
      FROM square_traffic),
n AS (SELECT square_id, ts, true AS new, internet::DOUBLE AS b FROM d)
SELECT ts::DATE AS day, count(old) AS n_history, count(new) AS n_landed,
  count(*) FILTER (old AND new) AS n_both,
  count(*) FILTER (old AND new AND a IS NULL AND b IS NOT NULL) AS n_gained,
  count(*) FILTER (old AND new AND a IS NOT NULL AND b IS NULL) AS n_lost,
  count(*) FILTER (old AND new AND a > 0 AND b = 0) AS n_zeroed,
  coalesce(sum(a) FILTER (b IS NOT NULL), 0)::DOUBLE AS total_history,
  coalesce(sum(b) FILTER (a IS NOT NULL), 0)::DOUBLE AS total_landed
FROM h FULL JOIN n USING (square_id, ts) GROUP BY 1"""
PROFILE_LANDING_FILES_SQL = f"""WITH {PROFILE_CTE},
firsts AS (SELECT source_file, min(line_no) AS first_line_no FROM
  (SELECT source_file, line_no FROM landing_a UNION ALL SELECT source_file, line_no FROM landing_b)
  GROUP BY 1)
SELECT p.file_name, p.cols AS columns, len(p.cols)::INT AS n_columns, p.layout, f.first_line_no
FROM prof p LEFT JOIN firsts f ON f.source_file = p.file_name"""
LANDING_FILE_REPORT_SQL = f"""WITH {PROFILE_CTE}, {NORM_CTE},
readc AS (SELECT source_file, count(*) AS n FROM
  (SELECT source_file FROM landing_a UNION ALL SELECT source_file FROM landing_b) GROUP BY 1),
keptc AS (SELECT source_file, count(*) AS n FROM u GROUP BY 1),
st AS (SELECT p.file_name, p.layout,
  CASE WHEN NOT p.name_ok THEN 'excluded'
       WHEN p.file_name IN (SELECT source_file FROM keptc) THEN 'loaded'
       WHEN p.file_name IN (SELECT file_name FROM okfiles)
         AND p.file_name NOT IN (SELECT source_file FROM ra WHERE square_id IS NULL OR ts IS NULL)
         AND p.file_name NOT IN (SELECT source_file FROM rb WHERE square_id IS NULL OR ts IS NULL)
         THEN 'loaded'
       ELSE 'skipped' END AS status
  FROM prof p)
SELECT st.file_name, st.layout, st.status, coalesce(r.n, 0)::BIGINT AS rows_read,
  CASE WHEN st.status = 'loaded' THEN coalesce(k.n, 0) ELSE 0 END::BIGINT AS rows_kept
FROM st LEFT JOIN readc r ON r.source_file = st.file_name LEFT JOIN keptc k ON k.source_file = st.file_name"""
