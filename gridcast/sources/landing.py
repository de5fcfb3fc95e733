"""Landed raw files of two layouts into one 10-minute fact table.

Layout A lines are ``datetime, CellID, countrycode, ..., internet`` (one line
per square, interval and country code); layout B lines are ``SquareID,
Timestamp (epoch ms), InternetTraffic``. A catalog ``(file_name, header,
landed_at)`` names every landed file and its header line. Landed rows are
``(source_file, line_no, <header columns lower-cased>)``, where ``line_no``
increases in file order.

The layout is read from the header, not the file name. A file is used only
if its name matches the daily pattern without ``_parsed``, its header has the
columns its layout needs, and none of its kept rows lacks a square id or a
parseable time; otherwise the whole file is skipped and reported. Duplicates
across and within files are resolved by one precedence: layout A before B,
then file name, then line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.columns import epoch_ms_to_wall_time

# File names of daily landings; anything else in the landing area is ignored.
NAME_LIKE = "sms-call-internet-mi-%.csv"
EXCLUDE_MARK = "_parsed"
# Header names that identify a layout, and the names each layout needs.
LAYOUT_A_KEYS = ["datetime", "CellID"]
LAYOUT_B_KEYS = ["SquareID", "Timestamp"]
LAYOUT_A_NEEDS = ["datetime", "CellID", "internet"]
LAYOUT_B_NEEDS = ["SquareID", "Timestamp", "InternetTraffic"]
HOME_COUNTRY = 0
MAX_NAMES = 100_000  # file names, some 5 MB, that are copied to every executor at most
# Interval start as written in layout A: date, then a space or 'T', then time with seconds.
DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"


def clean_header(h: str | Column) -> Column:
    """Header without a leading byte-order mark and trailing CR or spaces."""
    h = F.col(h) if isinstance(h, str) else h
    return F.regexp_replace(F.regexp_replace(h, "^\ufeff", ""), "[\r ]+$", "")


def _has_all(cols: Column, names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.array_contains(cols, n)
    return cond


def profile_catalog(catalog: DataFrame) -> DataFrame:
    """Per catalogued file: cleaned column names, layout, selection and header errors.

    Adds ``columns`` (array, empty for no header), ``n_columns``, ``layout``
    ('A', 'B' or NULL), ``name_ok`` (daily pattern, not ``_parsed``) and
    ``header_error`` (NULL or the reason the header cannot be used).
    """
    cols = F.when(F.col("header").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.split(clean_header("header"), ","))
    out = catalog.withColumn("columns", cols)
    c = F.col("columns")
    layout = (F.when(_has_all(c, LAYOUT_A_KEYS), F.lit("A"))
              .when(_has_all(c, LAYOUT_B_KEYS), F.lit("B")))
    out = out.withColumn("n_columns", F.size(c).cast("int")).withColumn("layout", layout)

    def missing(needs: list[str]) -> Column:
        return F.array_join(F.array_except(F.array(*[F.lit(n) for n in needs]), c), ", ")

    err = (F.when(F.col("header").isNull(), F.lit("no header: not a CSV file"))
           .when(F.col("layout").isNull(), F.lit("header matches no layout"))
           .when((F.col("layout") == "A") & ~_has_all(c, LAYOUT_A_NEEDS),
                 F.concat(F.lit("layout A header lacks "), missing(LAYOUT_A_NEEDS)))
           .when((F.col("layout") == "B") & ~_has_all(c, LAYOUT_B_NEEDS),
                 F.concat(F.lit("layout B header lacks "), missing(LAYOUT_B_NEEDS))))
    name_ok = F.col("file_name").like(NAME_LIKE) & ~F.col("file_name").contains(EXCLUDE_MARK)
    return out.withColumn("header_error", err).withColumn("name_ok", name_ok)


def in_files(rows: DataFrame, files: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``source_file`` is among ``files``, or is not with ``how="left_anti"``.

    Up to MAX_NAMES names are copied to every executor, so the rows stay where they are, however
    many of them one file has. More names than that are joined by a shuffle.
    """
    names = [r[0] for r in files.select("source_file").distinct().limit(MAX_NAMES + 1).collect()]
    if len(names) > MAX_NAMES:
        return rows.join(files.distinct(), "source_file", how)
    few = rows.sparkSession.createDataFrame([(n,) for n in names], "source_file string")
    return rows.join(F.broadcast(few), "source_file", how)


def usable_files(profile: DataFrame, layout: str) -> DataFrame:
    """File names of one layout whose name and header allow reading."""
    return (profile.where(F.col("name_ok") & F.col("header_error").isNull()
                          & (F.col("layout") == layout))
            .select(F.col("file_name").alias("source_file")))


def parse_datetime_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` as timestamp_ntz; NULL if invalid."""
    c = F.col(c) if isinstance(c, str) else c
    part = [F.regexp_extract(c, DATETIME_PATTERN, i).cast("int") for i in range(1, 7)]
    ok = c.rlike(DATETIME_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(*part))


def _drop_bad_files(rows: DataFrame) -> DataFrame:
    """Remove every row of a file in which some kept row lacks a key or a time."""
    return in_files(rows, rows.where(F.col("square_id").isNull() | F.col("ts").isNull()),
                    "left_anti")


def normalize_layout_a(rows_a: DataFrame, profile: DataFrame, country: int | None = HOME_COUNTRY,
                       fill: float | None = 0.0) -> DataFrame:
    """Layout A rows of usable files in the fact schema, repeats kept.

    Keeps ``countrycode = country`` (NULL is not a match; ``country=None``
    keeps all), renames, parses the time, turns a NULL measure into ``fill``.
    """
    rows = in_files(rows_a, usable_files(profile, "A"))
    if country is not None and "countrycode" in rows_a.columns:
        rows = rows.where(F.col("countrycode") == country)
    internet = F.col("internet").cast("float")
    if fill is not None:
        internet = F.coalesce(internet, F.lit(fill).cast("float"))
    out = rows.select("source_file", "line_no", F.col("cellid").cast("bigint").alias("square_id"),
                      parse_datetime_text("datetime").alias("ts"), internet.alias("internet"))
    return _drop_bad_files(out)


def normalize_layout_b(rows_b: DataFrame, profile: DataFrame, tz: str = "UTC") -> DataFrame:
    """Layout B rows of usable files in the fact schema: epoch ms as wall time in ``tz``."""
    rows = in_files(rows_b, usable_files(profile, "B"))
    out = rows.select("source_file", "line_no", F.col("squareid").cast("bigint").alias("square_id"),
                      epoch_ms_to_wall_time("epoch_ms", tz).alias("ts"),
                      F.col("internettraffic").cast("float").alias("internet"))
    return _drop_bad_files(out)


def union_sources(rows_a: DataFrame, rows_b: DataFrame) -> DataFrame:
    """Both normalised layouts in one table with ``layout``; nothing removed."""
    return (rows_a.select(F.lit("A").alias("layout"), "*")
            .unionByName(rows_b.select(F.lit("B").alias("layout"), "*")))


def precedence(layout: str = "layout", source_file: str = "source_file",
               line_no: str = "line_no") -> Column:
    """Sort key of a landed row: layout A first, then file name, then line."""
    return F.struct(F.col(layout).alias("l"), F.col(source_file).alias("f"),
                    F.col(line_no).alias("n"))


def dedup(unioned: DataFrame, key: list[str] | None = None, combine: str = "first") -> DataFrame:
    """One row per ``(square_id, ts)``: the first by :func:`precedence`.

    ``min_by`` is a partial aggregate, so a key repeated in many files or lines
    is reduced map-side before the shuffle. ``n_dropped`` counts the others.
    With ``combine="sum"`` the kept row's measure is instead the sum of the
    non-missing measures of all rows of the key (for feeds that split one
    interval over several lines); source columns still name the first row.
    """
    key = key or ["square_id", "ts"]
    best = F.min_by(F.struct("internet", "source_file", "layout", "line_no"), precedence())
    aggs = [best.alias("_b"), F.count(F.lit(1)).alias("_n")]
    if combine == "sum":
        aggs.append(F.sum(F.col("internet").cast("double")).cast("float").alias("_sum"))
    elif combine != "first":
        raise ValueError(f"combine must be 'first' or 'sum', not {combine!r}")
    agg = unioned.groupBy(*key).agg(*aggs)
    value = F.col("_sum") if combine == "sum" else F.col("_b.internet")
    return agg.select(*key, value.alias("internet"),
                      F.col("_b.source_file").alias("source_file"),
                      F.col("_b.layout").alias("layout"), F.col("_b.line_no").alias("line_no"),
                      (F.col("_n") - 1).alias("n_dropped"))


def file_report(profile: DataFrame, rows_a: DataFrame, rows_b: DataFrame) -> DataFrame:
    """Per catalogued file: layout, status ('loaded', 'skipped', 'excluded'), reason, counts.

    rows_read counts the file's landed rows; rows_kept the rows that reach the
    fact schema (after the country filter), 0 unless loaded. Every count comes
    from one conditional aggregate per landing table, so each table is
    scanned once.
    """
    kept_a = F.col("countrycode") == HOME_COUNTRY
    per_a = rows_a.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(kept_a).alias("rows_kept"),
        F.count_if(kept_a & F.col("cellid").isNull()).alias("_nk"),
        F.count_if(kept_a & parse_datetime_text("datetime").isNull()).alias("_nt"))
    per_b = rows_b.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(F.col("squareid").isNull()).alias("_nk"),
        F.count_if(F.col("epoch_ms").isNull()).alias("_nt"))
    per = (per_a.unionByName(per_b).groupBy("source_file")
           .agg(*[F.sum(c).alias(c) for c in ["rows_read", "rows_kept", "_nk", "_nt"]])
           .withColumnRenamed("source_file", "file_name"))
    msg = F.concat_ws("; ",
                      F.when(F.col("_nk") > 0, F.format_string("%d kept rows without square id",
                                                               F.col("_nk"))),
                      F.when(F.col("_nt") > 0, F.format_string("%d kept rows with unparseable time",
                                                               F.col("_nt"))))
    p = profile.join(per, "file_name", "left").withColumn(
        "row_error", F.when((F.coalesce("_nk", F.lit(0)) + F.coalesce("_nt", F.lit(0))) > 0, msg))
    status = (F.when(~F.col("name_ok"), F.lit("excluded"))
              .when(F.col("header_error").isNotNull() | F.col("row_error").isNotNull(),
                    F.lit("skipped"))
              .otherwise(F.lit("loaded")))
    reason = (F.when(~F.col("file_name").like(NAME_LIKE), F.lit("name does not match daily pattern"))
              .when(F.col("file_name").contains(EXCLUDE_MARK), F.lit("name marks a parsed copy"))
              .when(F.col("header_error").isNotNull(), F.col("header_error"))
              .otherwise(F.col("row_error")))
    return p.select("file_name", "layout", status.alias("status"), reason.alias("reason"),
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.when(status == "loaded", F.coalesce("rows_kept", F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("rows_kept"))


def profile_report(profile: DataFrame, rows_a: DataFrame, rows_b: DataFrame) -> DataFrame:
    """Schema-drift audit: columns, layout, first landed line and header error per file."""
    first = (rows_a.select("source_file", "line_no").unionByName(rows_b.select("source_file", "line_no"))
             .groupBy("source_file").agg(F.min("line_no").alias("first_line_no")))
    return (profile.join(first.withColumnRenamed("source_file", "file_name"), "file_name", "left")
            .select("file_name", "columns", "n_columns", "layout", "first_line_no",
                    F.col("header_error").alias("error")))


# --- raw CSV files --------------------------------------------------------------------
def read_headers(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Catalog ``(file_name, header, landed_at)`` of CSV files from their first lines.

    A file's first line is the first row of the split starting at offset 0;
    ``landed_at`` is the file's modification time.
    """
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.col("_metadata.file_modification_time").alias("_mt"),
        F.monotonically_increasing_id().alias("_pos"))
    return (lines.groupBy("path")
            .agg(F.min_by("value", F.struct("_blk", "_pos")).alias("header"),
                 F.max("_mt").alias("_mt"))
            .select(F.substring_index("path", "/", -1).alias("file_name"), "path", "header",
                    F.col("_mt").cast("timestamp_ntz").alias("landed_at")))


def read_landed_csv(spark: SparkSession, paths: list[str], header: str) -> DataFrame:
    """Landed rows of CSV files sharing one header, with a declared all-text schema.

    Columns take the header names lower-cased, in header order (a declared
    schema applies by position). ``line_no`` orders lines within a file: the
    split offset plus the row's position in its split, so it increases in file
    order but is not dense. Numeric columns are cast by name afterwards.
    """
    names = [n.strip().lower() for n in header.lstrip("\ufeff").rstrip("\r ").split(",")]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
          .csv(paths)
          .select("*", F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("source_file"),
                  F.col("_metadata.file_block_start").alias("_blk"),
                  F.monotonically_increasing_id().alias("_pos")))
    line_no = (F.col("_blk") * F.lit(1 << 20) + (F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))) + 2)
    casts = {"cellid": "bigint", "countrycode": "bigint", "squareid": "bigint",
             "timestamp": "bigint", "internet": "double", "internettraffic": "double",
             "smsin": "double", "smsout": "double", "callin": "double", "callout": "double"}
    out = [F.col(n).try_cast(casts[n]).alias(n) if n in casts else F.col(n) for n in names]
    df = df.select("source_file", line_no.alias("line_no"), *out)
    if "timestamp" in names:
        df = df.withColumnRenamed("timestamp", "epoch_ms")
    return df


def read_landing_folder(spark: SparkSession, paths: list[str] | str):
    """Catalog and landed rows of both layouts from raw CSV files.

    Headers are read first (one row per file), files are grouped by cleaned
    header, and each group is read with a declared schema in its own column
    order. File paths by header come to the driver, which lists all files anyway
    to plan a scan; no line but the headers does. All rows of a file without a
    country column are kept.
    Returns ``(catalog, rows_a, rows_b)`` in the shapes the ingest expects.
    """
    catalog = read_headers(spark, paths).persist()
    groups = (catalog.where(F.col("header").isNotNull())
              .groupBy(clean_header("header").alias("h"))
              .agg(F.collect_list("path").alias("paths")).collect())
    empty_a = spark.createDataFrame([], "source_file string, line_no bigint, datetime string, "
                                        "cellid bigint, countrycode bigint, smsin double, "
                                        "smsout double, callin double, callout double, "
                                        "internet double")
    empty_b = spark.createDataFrame([], "source_file string, line_no bigint, squareid bigint, "
                                        "epoch_ms bigint, internettraffic double")
    rows_a, rows_b = empty_a, empty_b
    for g in groups:
        names = g["h"].split(",")
        df = read_landed_csv(spark, g["paths"], g["h"])
        if "countrycode" not in df.columns:  # such a file has home traffic only
            df = df.withColumn("countrycode", F.lit(HOME_COUNTRY))
        if set(LAYOUT_A_KEYS) <= set(names):
            rows_a = rows_a.unionByName(_conform(df, empty_a))
        elif set(LAYOUT_B_KEYS) <= set(names):
            rows_b = rows_b.unionByName(_conform(df, empty_b))
    return catalog.select("file_name", "header", "landed_at"), rows_a, rows_b


def _conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with exactly the columns and types of ``like``; absent columns are NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in like.schema.fields])
