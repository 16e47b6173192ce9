"""Keep member daily sales current as receipt lines arrive.

A batch is a file of lines.  Its lines are read once and kept as sums per line of business,
member version and trading day.  The target table is partitioned by month; a run replaces
the months that are touched by new or removed files, or by members and days that are looked
up differently than before.  Months are worked out anew from the sums, nothing is added to
old results, so a run that stops anywhere is simply done again by the next one.  What a run
has done counts from the moment at which it is logged, its last step.

The state folder holds ``sums``, ``lookups`` (what changed in them), ``log`` (files and
whether they are there), each by run, and the ``target``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rebuy.operators.lines import (
    CalendarSpec,
    LineSpec,
    Measure,
    MemberSpec,
    calendar,
    filter_lines,
    member_numbers,
    member_profiles,
    rollup_to_members,
)
from rebuy.session import output_path, write_table
from rebuy.sources.catalog import CatalogTables
from rebuy.sources.schemas import FACT_TRANSLINE
from rebuy.sources.warehouse import Source, Warehouse, declared_columns
from rebuy.streaming.common import state_folder, table_location

KEYS = ["lob_id", "member_id", "lv", "trs_date"]
TARGET = "lob_id int, member_id long, lv string, trs_date date, sales decimal(28,2), lines long, month int"
SUMS = "file long, lob_id int, member_id long, date_id long, sales decimal(28,2), lines long, run long"
LOOKUPS = "kind string, key long, value long, run long"
LOG = "file long, path string, present boolean, run long"
FILE_PARTS = ("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
#: Tasks, and so files, that one month's rows are spread over.
FILES_PER_MONTH = 32


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _latest(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    return rows.groupBy(keys).agg(F.max_by(value, "run").alias(value))


def line_sums(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Sales and line counts per file, line of business, member version and trading day."""
    lines = spark.read.parquet(*paths).withColumn("file", F.xxhash64(*FILE_PARTS))
    kept = filter_lines(declared_columns(lines, T.StructType([*FACT_TRANSLINE, T.StructField("file", T.LongType())]), "fact_transline"), LineSpec())
    sums = kept.groupBy("file", "lob_id", "member_id", "date_id")
    return sums.agg(F.sum("transline_amount").cast("decimal(28,2)").alias("sales"), F.count(F.lit(1)).alias("lines"))


def current_lookups(wh: Warehouse, members: MemberSpec) -> DataFrame:
    """What each member version and day leads to: a hash of number and level, or a month."""
    profiles = member_profiles(wh.mx_members, members, ("lv",))
    found = member_numbers(wh.dim_member_hist, members).join(profiles, F.col("membership_number") == F.col("memberid"))
    value = F.xxhash64(F.sum(F.xxhash64("membership_number", "lv").cast("decimal(38,0)")))
    versions = found.groupBy(F.col("member_id").alias("key")).agg(value.alias("value"))
    days = wh.dim_date.select(F.lit("day").alias("kind"), F.col("date_id").alias("key"), _month("date").cast("long").alias("value"))
    return versions.select(F.lit("member").alias("kind"), "key", "value").unionByName(days)


def _month(day: str):
    return F.year(day) * 100 + F.month(day)


def _touched_months(wh: Warehouse, sums: DataFrame, files: DataFrame, lookups: DataFrame) -> list[int]:
    """Months with sales from changed files or members, or with changed days; the calendar bounds them."""
    by_file = sums.join(files.select("file"), "file", "left_semi").select("date_id")
    versions = lookups.filter("kind = 'member'").select(F.col("key").alias("member_id"))
    # All days of a changed file count already; only other files' members need looking up.
    unchanged = sums.join(files.select("file"), "file", "left_anti")
    by_member = unchanged.join(versions, "member_id", "left_semi").select("date_id")
    days = by_file.unionByName(by_member).distinct().join(wh.dim_date, "date_id").select(_month("date").alias("month"))
    moved = lookups.filter("kind = 'day'").select(F.explode(F.array("value", "was")).alias("month"))
    moved = moved.filter("month is not null").select(F.col("month").cast("int"))
    return [r["month"] for r in days.unionByName(moved).distinct().collect()]


def _replace_months(wh: Warehouse, sums: DataFrame, months: list[int], members: MemberSpec, target: str) -> None:
    """Work out the sales of ``months`` and replace their partitions."""
    days = calendar(wh.dim_date, CalendarSpec()).filter(_month("date").isin(months))
    measures = (Measure("sales", F.sum("sales"), "sum"), Measure("lines", F.sum("lines"), "sum"))
    rows = rollup_to_members(
        sums, days, member_numbers(wh.dim_member_hist, members), keys=("lob_id",), measures=measures,
        profiles=member_profiles(wh.mx_members, members, ("lv",)), profile_cols=("lv",),
    )
    rows = rows.select(
        "lob_id", "member_id", "lv", F.col("date").alias("trs_date"), F.col("sales").cast("decimal(28,2)").alias("sales"), "lines",
        _month("date").alias("month"),
    )
    # A row without lines makes sure that a month that has lost all others is replaced too.
    marks = wh.spark.createDataFrame([(m, 0) for m in months], "month int, lines long")
    rows = rows.unionByName(marks, allowMissingColumns=True)
    spread = rows.repartition("month", F.pmod(F.xxhash64("member_id"), F.lit(FILES_PER_MONTH)))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target)


def _commit(changed: DataFrame, folder: str, run: int) -> None:
    """Log the run's files; from now on what it has written counts."""
    changed.select("file", "path", "present").coalesce(1).write.mode("overwrite").parquet(f"{folder}/log/run={run}")


def incremental_daily_sales(
    spark: SparkSession, warehouse: Source, folder: str, members: MemberSpec = MemberSpec(require_profile=True)
) -> DataFrame:
    """Bring the state in ``folder`` up to date with the warehouse and return the target table."""
    wh = Warehouse(spark, warehouse)
    catalogued = isinstance(warehouse, CatalogTables)
    place = table_location(spark, warehouse.identifier(spark, "fact_transline")) if catalogued else f"{wh.source}/fact_transline.parquet"
    log = _read_or_empty(spark, f"{folder}/log", LOG)
    last = log.agg(F.max("run")).first()[0] or 0
    run = last + 1

    # This source lists files; their contents are not read.
    files = spark.read.format("binaryFile").load(place).select(F.xxhash64(*FILE_PARTS).alias("file"), "path")
    # Kept as a table of its own, so that joins go by the size of the list and not by that of the files.
    files = write_table(files, output_path(spark, "line-files"))
    known = _latest(log.filter("file is not null"), ["file", "path"], "present").filter("present")
    new = files.join(known, "file", "left_anti").select("file", "path", F.lit(True).alias("present"))
    gone = known.join(files, "file", "left_anti").select("file", "path", F.lit(False).alias("present"))
    changed = write_table(new.unionByName(gone), output_path(spark, "changed-files"))

    was = _latest(_read_or_empty(spark, f"{folder}/lookups", LOOKUPS).filter(F.col("run") <= last), ["kind", "key"], "value")
    now = current_lookups(wh, members).join(was.withColumnRenamed("value", "was"), ["kind", "key"], "full")
    now = now.filter(~F.col("value").eqNullSafe(F.col("was")))
    now.write.mode("overwrite").parquet(f"{folder}/lookups/run={run}")
    lookups = spark.read.parquet(f"{folder}/lookups/run={run}")

    if changed.limit(1).count() or lookups.limit(1).count():
        # As with any scan, the list of the files to read lies with the driver.
        paths = [place] if not last else [r["path"] for r in changed.filter("present").select("path").collect()]
        fresh = line_sums(spark, paths) if paths else spark.createDataFrame([], SUMS).drop("run")
        fresh.write.mode("overwrite").parquet(f"{folder}/sums/run={run}")
        sums = _read_or_empty(spark, f"{folder}/sums", SUMS)
        months = _touched_months(wh, sums, changed, lookups)
        if months:
            _replace_months(wh, sums.join(files.select("file"), "file", "left_semi"), months, members, f"{folder}/target")
        # A run without changed files is logged with an empty row.
        nothing = spark.createDataFrame([(None, None, None)], "file long, path string, present boolean")
        _commit(changed.unionByName(nothing), folder, run)
    return _read_or_empty(spark, f"{folder}/target", TARGET).filter("lines > 0").select(*KEYS, "sales", "lines")


def incremental_daily_sales_merge(spark: SparkSession, warehouse_dir: Source) -> DataFrame:
    """Member daily sales kept current by reading each file of lines once and replacing the months it touches."""
    folder = state_folder(spark, "incremental_daily_sales_merge", warehouse_dir)
    return incremental_daily_sales(spark, warehouse_dir, folder)
