"""Joining receipt lines to member- or item-sized tables when a few keys are hot.

Line-level extracts cannot pre-aggregate: every line goes through the join.
When one key holds a large share of the lines (a shared non-member account
scanning all day in every store), a plain shuffle join sends all of its lines
to one task.  ``balanced_join`` finds such keys first and spreads only them:

1. ``hot_keys`` counts lines per key with map-side partial counts (one pass
   over the key column only) and brings to the driver only the keys holding at
   least ``min_share`` of all lines; there can be at most ``1 / min_share`` of
   those, so the list is bounded whatever the data size.
2. Lines of a hot key get a salt from a hash of their own columns, spreading
   them over ``salts`` tasks; the table's row for a hot key is repeated once
   per salt.  Other keys keep salt 0 and join as usual.

Every line still meets exactly the table rows it would meet without salting,
so inner, left outer and left semi joins give the same rows as a plain join.
The table side grows by at most ``len(hot) * (salts - 1)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "_salt"
# Default share of all lines above which a key counts as hot.
HOT_SHARE = 0.002


def hot_keys(lines: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Keys that hold at least ``min_share`` of the rows of ``lines`` (at most ``1 / min_share`` keys).

    One Spark job: the per-key counts are shuffled once and reused for both
    the total and the filter.
    """
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(key).isNotNull())
    total = counts.agg(F.sum("_n").alias("_total"))
    limit = int(1 / min_share) + 1
    heavy = (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("_n") >= F.col("_total") * F.lit(min_share))
        .orderBy(F.col("_n").desc())
        .limit(limit)
    )
    return [r[key] for r in heavy.select(key).collect()]


def _default_salts(lines: DataFrame, hot: Sequence) -> int:
    # All copies together stay near the number of shuffle partitions.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, partitions // len(hot))


def balanced_join(
    lines: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
    salts: int | None = None,
) -> DataFrame:
    """``lines.join(table, key, how)`` with the hot keys' lines spread over ``salts`` tasks.

    ``table`` must have at most one row per key (a dimension).  ``hot``
    defaults to ``hot_keys(lines, key)``; with no hot key this is a plain join.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "leftsemi"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = list(hot_keys(lines, key) if hot is None else hot)
    if not hot:
        return lines.join(table, key, how)
    n = salts or _default_salts(lines, hot)
    is_hot = F.col(key).isin(*hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in lines.columns]), F.lit(n))
    salted_lines = lines.withColumn(SALT, F.when(is_hot, spread).otherwise(F.lit(0)).cast("long"))
    zero = F.lit(0).cast("long")
    copies = F.when(is_hot, F.sequence(zero, F.lit(n - 1).cast("long"))).otherwise(F.array(zero))
    salted_table = table.withColumn(SALT, F.explode(copies))
    return salted_lines.join(salted_table, [key, SALT], how).drop(SALT)


def hash_join_settings(spark: SparkSession) -> dict[str, str]:
    """Settings under which a shuffled join hashes the table's rows instead of sorting all lines.

    Spark does so where every shuffled part of the table is at most as large as the
    advisory partition size; a larger table is still joined by sorting, which can spill.
    """
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": size}
