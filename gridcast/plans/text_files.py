"""Raw CSV text to the fact table, for files that were landed line by line.

Every file's first line names its columns, so files may order them differently. A file with
a fault in its header or in a row to keep is skipped whole and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import epoch_ms_to_wall_time
from gridcast.operators.explore import check_required, quality_report, sample_rows
from gridcast.operators.series import ranked_totals
from gridcast.plans.ingest import FACT_COLUMNS, NoUsableFiles
from gridcast.session import run_dir
from gridcast.sources import landing
from gridcast.sources.history import read_table, write_parquet, write_report, write_series_by_day

LAST_EPOCH_MS = 253_402_300_799_999  # end of the year 9999


def fields(line: Column) -> Column:
    """A CSV line's fields, without quotes around them, a byte-order mark and carriage returns."""
    bare = F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r+$", "")
    return F.transform(F.split(bare, ",", -1), lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"))


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(files, rows)`` of CSV text ``source_file, line_no, line``; line 1 is the header.

    ``files`` has a row for each file with the fault of its header, if any. ``rows`` holds the
    rows of faultless headers that are to be kept, with ``fault`` where one can't be read.
    """
    lines = lines.where(F.col("source_file").like(landing.NAME_LIKE)
                        & ~F.col("source_file").contains(landing.EXCLUDE_MARK))
    names = F.col("names")
    layout = (F.when(landing._has_all(names, landing.LAYOUT_A_NEEDS), "A")
              .when(landing._has_all(names, landing.LAYOUT_B_NEEDS), "B"))
    files = (lines.groupBy("source_file")
             .agg(F.min(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
             .withColumn("names", fields(F.col("header"))).withColumn("layout", layout)
             .withColumn("fault", F.when(F.col("header").isNull(), "no header")
                         .when(F.col("layout").isNull(), "a needed column is missing")))

    def field(name: str) -> Column:
        """The text in the named column; null if empty, left out or without such a column."""
        return F.nullif(F.get("found", F.array_position(names, name).cast("int") - 1), F.lit(""))

    def either(a: str | Column, b: str | Column) -> Column:
        a, b = (field(c) if isinstance(c, str) else c for c in (a, b))
        return F.when(F.col("layout") == "A", a).otherwise(b)

    epoch = field("Timestamp").try_cast("bigint")
    traffic = either("internet", "InternetTraffic")
    country = field("countrycode").try_cast("bigint") == landing.HOME_COUNTRY
    too_long = F.size("found") > F.size("names")
    rows = (lines.where((F.col("line_no") != 1) & ~F.col("line").rlike(r"^\s*$"))
            .join(files.where("fault IS NULL").select("source_file", "names", "layout"),
                  "source_file")
            .withColumn("found", fields(F.col("line")))
            .where(too_long | (F.col("layout") == "B") | country
                   | ~F.array_contains("names", "countrycode"))
            .select("source_file", "line_no", "layout",
                    either("CellID", "SquareID").try_cast("bigint").alias("square_id"),
                    either(landing.parse_datetime_text(field("datetime")),
                           F.when(F.abs(epoch) <= LAST_EPOCH_MS, epoch_ms_to_wall_time(epoch))
                           ).alias("ts"),
                    F.coalesce(traffic.try_cast("double"), F.when(F.col("layout") == "A", 0.0))
                    .cast("float").alias("internet"),
                    too_long.alias("_long"),
                    (traffic.isNotNull() & traffic.try_cast("double").isNull()).alias("_bad")))
    fault = (F.when(F.col("_long"), "a line has more fields than the header")
             .when(F.col("square_id").isNull(), "a row has no readable square id")
             .when(F.col("ts").isNull(), "a row has no readable time")
             .when(F.col("_bad"), "a row has unreadable traffic"))
    return (files.select("source_file", "layout", "fault"),
            rows.withColumn("fault", fault).drop("_long", "_bad"))


def ingest_text_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The fact table from landed CSV text, written by day with its reports.

    ``folder`` receives the facts, a report on files, a quality report, totals per square as
    CSV, a repeatable 1% sample and which watched squares have data.
    """
    folder = folder or run_dir(spark, "ingest_text_files")
    files, rows = parse_lines(read_table(spark, data_dir, "landing_text"))
    rows = write_parquet(rows, f"{folder}/rows")
    of_rows = rows.groupBy("source_file").agg(F.min("fault").alias("row_fault"),
                                              F.count("*").alias("n_rows"))
    report = write_parquet(files.join(of_rows, "source_file", "left").select(
        "source_file", "layout", F.coalesce("fault", "row_fault").alias("fault"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows")), f"{folder}/files")
    if report.where("fault IS NULL").isEmpty():
        raise NoUsableFiles("no text file could be loaded")
    good = landing.in_files(rows, report.where("fault IS NOT NULL"), "left_anti")
    facts = write_series_by_day(landing.dedup(good).select(*FACT_COLUMNS), f"{folder}/facts")
    facts = facts.select(*FACT_COLUMNS)
    write_parquet(quality_report(facts), f"{folder}/quality")
    write_report(ranked_totals(facts), f"{folder}/totals_csv", ["rank"])
    write_parquet(sample_rows(facts), f"{folder}/sample")
    write_parquet(check_required(facts, read_table(spark, data_dir, "watch_squares")),
                  f"{folder}/watched")
    return facts
