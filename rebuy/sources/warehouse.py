"""Reading the warehouse: one declared-schema DataFrame per table, read lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rebuy.sources.catalog import CatalogTables
from rebuy.sources.schemas import TABLE_SCHEMAS

#: Where jobs read a warehouse: a folder of Parquet tables, or tables of a catalog.
Source = str | CatalogTables


class MissingColumnError(ValueError):
    """A table lacks a declared column, or stores it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps written with or without a zone carry the same instants here.
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, stamps) and isinstance(declared, stamps)


def check_columns(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise MissingColumnError unless ``found`` has every declared column and type."""
    by_name = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in by_name]
    if missing:
        raise MissingColumnError(f"{table}: missing column(s) {', '.join(missing)}")
    wrong = [
        f"{f.name} is {by_name[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if not _compatible(by_name[f.name], f.dataType)
    ]
    if wrong:
        raise MissingColumnError(f"{table}: " + "; ".join(wrong))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    name: str = "table",
    fmt: str = "parquet",
) -> DataFrame:
    """Read ``path`` with the declared ``schema`` after checking the stored one.

    Only the footer is read for the check.
    """
    return declared_columns(spark.read.format(fmt).load(path), schema, name)


def declared_columns(stored: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """The declared columns in declared order, so that unknown ones are pruned at the scan."""
    check_columns(stored.schema, schema, name)
    return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """The retail star schema: ``<source>/<table>.parquet``, or tables of a catalog.

    Tables are read on first use, so a job touches only those that it needs.
    """

    def __init__(self, spark: SparkSession, source: Source, fmt: str = "parquet"):
        self.spark = spark
        self.source = source.rstrip("/") if isinstance(source, str) else source
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = TABLE_SCHEMAS[name]
            if isinstance(self.source, CatalogTables):
                stored = self.spark.table(self.source.identifier(self.spark, name))
                self._tables[name] = declared_columns(stored, schema, name)
            else:
                self._tables[name] = read_table(self.spark, f"{self.source}/{name}.{self.fmt}", schema, name, self.fmt)
        return self._tables[name]

    @property
    def fact_transline(self) -> DataFrame:
        return self.table("fact_transline")

    @property
    def fact_ph_transline(self) -> DataFrame:
        return self.table("fact_ph_transline")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_member_hist(self) -> DataFrame:
        return self.table("dim_member_hist")

    @property
    def mx_members(self) -> DataFrame:
        return self.table("mx_members")

    @property
    def dim_item(self) -> DataFrame:
        return self.table("dim_item")

    @property
    def member_targeting(self) -> DataFrame:
        return self.table("member_targeting")

    @property
    def member_targeting_hist(self) -> DataFrame:
        return self.table("member_targeting_hist")
