"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rebuy.session import shared_folder
from rebuy.sources.catalog import CatalogTables
from rebuy.sources.schemas import TABLE_SCHEMAS
from rebuy.sources.warehouse import Source


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark can read."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(location) and store.getFileStatus(location).isDirectory()


def table_location(spark: SparkSession, identifier: str) -> str:
    """Where the catalog says that a table's files are."""
    described = spark.sql(f"DESCRIBE FORMATTED {identifier}").filter("col_name = 'Location'")
    return described.first()["data_type"].rstrip("/")


def stream_table(
    spark: SparkSession, warehouse_dir: Source, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read warehouse table ``name`` as a stream of new files, with its declared schema.

    A table stored as a folder of part files is streamed as that folder.  One stored as
    a single file, in a folder or in the catalog, is read by streaming the folder around it
    filtered to that file name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if isinstance(warehouse_dir, CatalogTables):
        place = table_location(spark, warehouse_dir.identifier(spark, name))
        if is_folder(spark, place):
            return reader.parquet(place)
        folder, _, file = place.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    root = warehouse_dir.rstrip("/")
    if is_folder(spark, f"{root}/{name}.parquet"):
        return reader.parquet(f"{root}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def state_folder(spark: SparkSession, job: str, source: Source) -> str:
    """A stable folder per job and source, so a rerun resumes from its checkpoint."""
    tag = hashlib.sha1(str(source).rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/rebuy-state/{job}/{tag}"


def reduce_new_files(lines: DataFrame, reduce: Callable[[DataFrame], DataFrame], folder: str) -> None:
    """Reduce each micro-batch of new lines and write it to ``folder/updates/batch_id=<id>``.

    The reduced batches add up to the whole when read together, so no state is kept and
    lines count however late they come.  Overwriting by batch id makes a micro-batch that
    is replayed after a failure replace its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{folder}/updates/batch_id={batch_id}")

    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def read_updates(spark: SparkSession, folder: str, columns: Mapping[str, T.DataType]) -> DataFrame:
    """All written micro-batches of ``folder`` together; empty if there are none yet."""
    schema = T.StructType([T.StructField(name, kind) for name, kind in columns.items()])
    try:
        return spark.read.schema(schema).parquet(f"{folder}/updates").select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], schema)
