"""Flat-file and database sources and sinks.

CSV follows the conventions of exported analysis files: a header line, ``NA``
for missing values, double-quote escaping, and blanks kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.sources.warehouse import check_columns

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_source(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    drop_leading_index: bool = False,
) -> DataFrame:
    """Read a CSV export.

    With ``schema`` the header is checked against it and a missing column is an
    error; without it types are inferred (fine for exploration, slow at scale).
    ``drop_leading_index`` removes the unnamed row-number column that many
    exporters write first.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        header = reader.csv(path).schema
        names = [f.name for f in header.fields]
        if drop_leading_index and names:
            names = names[1:]
        check_columns(
            T.StructType([T.StructField(n, T.StringType()) for n in names]),
            T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]),
            path,
        )
        raw = reader.option("enforceSchema", "false").csv(path)
        df = raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
        return df
    if drop_leading_index:
        df = df.drop(df.columns[0])
    return df


def csv_sink(
    df: DataFrame,
    path: str,
    index_column: str | None = None,
    order_by: tuple[str, ...] = (),
    single_file: bool = True,
) -> None:
    """Write ``df`` as CSV with a header.

    ``index_column`` adds a leading 1-based row number in ``order_by`` order, as
    row-numbered report exports carry.  The row number needs one ordered pass,
    so it is meant for report-sized outputs; ``single_file`` then writes one
    part file.
    """
    out = df
    if index_column:
        keys = [F.col(c).asc_nulls_last() for c in (order_by or tuple(df.columns))]
        out = df.select(F.row_number().over(Window.orderBy(*keys)).alias(index_column), *df.columns)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def jdbc_source(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Run ``query`` (or read ``table``) on a database over JDBC.

    A query is wrapped as a derived table so that it can still be split into
    ``num_partitions`` parallel range reads on ``partition_column``.
    Credentials and drivers come from the caller's ``options``.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    source = table if table is not None else f"({query}) rebuy_q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
