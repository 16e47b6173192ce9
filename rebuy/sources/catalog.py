"""Warehouse tables that live in a catalog, possibly in several databases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


class MissingTableError(LookupError):
    """No database of the search path has the table."""


@dataclass(frozen=True)
class CatalogTables:
    """Where the catalog keeps the warehouse's tables.

    ``databases`` are searched in order, each as ``database`` or ``catalog.database``.
    ``names`` gives tables that are called otherwise, with or without their database:
    ``CatalogTables(("sales", "crm"), {"mx_members": "profiles", "dim_item": "stock.item"})``.
    """

    databases: tuple[str, ...]
    names: Mapping[str, str] = field(default_factory=dict)

    def identifier(self, spark: SparkSession, table: str) -> str:
        """The full catalog name of a warehouse table."""
        name = self.names.get(table, table)
        found = [name] if "." in name else [f"{database}.{name}" for database in self.databases]
        for full in found:
            if spark.catalog.tableExists(full):
                return full
        raise MissingTableError(f"{table}: no such table as {' or '.join(found)}")

    def __str__(self) -> str:
        return ";".join([*self.databases, *(f"{table}={name}" for table, name in sorted(self.names.items()))])
