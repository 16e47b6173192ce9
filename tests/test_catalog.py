"""Jobs read tables of several databases as they read a folder."""

from __future__ import annotations

import tempfile

import pytest

from rebuy.plans import repurchase, sales
from rebuy.sources import CatalogTables, MissingColumnError, MissingTableError, Warehouse
from rebuy.streaming import jobs as streams


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    """The sample's tables in two databases; profiles go by another name."""
    folder = tempfile.mkdtemp(prefix="rebuy-catalog-", dir="/tmp")
    places = {
        "test_sales": {"fact_transline": "fact_transline", "dim_date": "dim_date"},
        "test_crm": {"dim_member_hist": "dim_member_hist", "profiles": "mx_members", "dim_item": "dim_date"},
    }
    for database, tables in places.items():
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/{database}'")
        for name, table in tables.items():
            path = f"{data_root}/sf0.001/{table}.parquet"
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    yield CatalogTables(("test_sales", "test_crm"), {"mx_members": "profiles"})
    for database in places:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "job", [repurchase.repurchase_durations, sales.member_daily_sales, streams.streaming_first_purchase], ids=lambda job: job.__name__
)
def test_jobs_give_what_they_give_on_the_folder(spark, data_root, catalog, job):
    assert _rows(job(spark, catalog)) == _rows(job(spark, f"{data_root}/sf0.001"))


def test_missing_tables_and_columns(spark, catalog):
    with pytest.raises(MissingTableError, match="test_sales.member_targeting or test_crm.member_targeting"):
        _ = Warehouse(spark, catalog).member_targeting
    with pytest.raises(MissingColumnError, match="item_id"):
        _ = Warehouse(spark, catalog).dim_item
    full = CatalogTables((), {"dim_date": "test_sales.dim_date"})
    assert Warehouse(spark, full).dim_date.count() > 1000
