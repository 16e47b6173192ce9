"""Kaplan-Meier product-limit curves, Greenwood bands, and reading them.

The estimator first reduces durations to a risk table: one row per stratum
and distinct duration, with the count of members and of events there.  Its
size is bounded by the number of distinct durations (days in the observation
window) times strata, independent of how many members there are, so the
ordered running sums and products over it are cheap at any scale; all the
member-level work is the partial aggregation that builds it.

For each distinct time ``t`` of a stratum, with ``d`` events at ``t`` and
``n`` members whose duration is at least ``t``:

* ``S(t) = prod(1 - d/n)`` and ``G(t) = sum(d / (n (n - d)))`` over times <= t
* ``std_err = S sqrt(G)``; band ``S exp(-/+ z sqrt(G))``, upper capped at 1
* where ``S = 0`` the error and band are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Two-sided 95% normal quantile.
Z95 = 1.959963984540054

CURVE_COLUMNS = ("time", "n_risk", "n_event", "n_censor", "survival", "std_err", "lower", "upper")
HORIZON_COLUMNS = ("time", "n_risk", "n_event", "survival", "std_err", "lower", "upper")


def risk_table(durations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, time, n_at, n_event)``: members and events per distinct duration."""
    return durations.groupBy(*by, F.col("duration").cast("int").alias("time")).agg(
        F.count(F.lit(1)).alias("n_at"),
        F.sum(F.col("purchase").cast("long")).alias("n_event"),
    )


def kaplan_meier(durations: DataFrame, by: Sequence[str] = (), z: float = Z95) -> DataFrame:
    """One curve row per stratum and distinct duration (see the module notes).

    ``durations`` needs ``duration`` and ``purchase`` (1 event, 0 censored).
    """
    return curve_of(risk_table(durations, by), by, z)


def curve_of(table: DataFrame, by: Sequence[str] = (), z: float = Z95) -> DataFrame:
    """The curve of a ``risk_table``."""
    by = list(by)
    # Both frames share one ordering, so a single sort per stratum serves them.
    ordered = Window.partitionBy(*by).orderBy("time")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_risk = F.sum("n_at").over(whole) - F.sum("n_at").over(upto) + F.col("n_at")
    staged = table.select(
        *by,
        "time",
        n_risk.alias("n_risk"),
        F.col("n_event"),
        (F.col("n_at") - F.col("n_event")).alias("n_censor"),
    )
    term = F.try_divide(F.col("n_event"), F.col("n_risk") * (F.col("n_risk") - F.col("n_event")))
    staged = staged.select(
        "*",
        F.product(1.0 - F.col("n_event") / F.col("n_risk")).over(upto).alias("survival"),
        F.sum(term).over(upto).alias("_g"),
    )
    alive = F.col("survival") > 0
    root = F.sqrt("_g")
    return staged.select(
        *by,
        "time",
        "n_risk",
        "n_event",
        "n_censor",
        "survival",
        F.when(alive, F.col("survival") * root).alias("std_err"),
        F.when(alive, F.col("survival") * F.exp(-z * root)).alias("lower"),
        F.when(alive, F.least(F.col("survival") * F.exp(z * root), F.lit(1.0))).alias("upper"),
    )


def _read_at(curve: DataFrame, by: Sequence[str], points: Column, name: str, fields: Sequence[str]) -> DataFrame:
    """An as-of lookup of the step function at ``points`` (an array column of days).

    The first curve row of each stratum also emits one marker row per point,
    so markers exist exactly for the strata the curve has.  One ordered
    window per stratum then carries the last curve row at or before each
    marker forward (curve rows sort before a marker on the same day), with
    running totals of members and events.  The work is linear in curve rows
    plus points, and the curve is bounded by the days in the window, so the
    per-stratum sort stays small.  Each marker row carries ``_at`` (that curve
    row), ``_cum_at`` and ``_cum_event`` (totals up to the point),
    ``_prev_event`` (events up to the previous point), and the stratum's
    largest time ``_last`` and member total ``_total``.
    """
    first = F.row_number().over(Window.partitionBy(*by).orderBy("time")) == 1
    own = F.array(F.struct(F.col("time").alias("t"), F.lit(0).alias("k")))
    marks = F.transform(points, lambda p: F.struct(p.cast("int").alias("t"), F.lit(1).alias("k")))
    emitted = F.when(F.col("_first"), F.concat(own, marks)).otherwise(own)
    rows = curve.withColumn("_first", first).select(
        *by, "time", "n_event", "n_censor", *fields, F.explode(emitted).alias("_r")
    )
    step = F.col("_r.k") == 0
    n_at = F.col("n_event") + F.col("n_censor")
    flat = rows.select(
        *by,
        F.col("_r.t").alias("_point"),
        F.col("_r.k").alias("_kind"),
        F.when(step, n_at).alias("_n_at"),
        F.when(step, F.col("n_event")).alias("_n_event"),
        F.when(step, F.struct(F.col("time").alias("time"), n_at.alias("n_at"), *map(F.col, fields))).alias("_row"),
    )
    ordered = Window.partitionBy(*by).orderBy("_point", "_kind")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    read = flat.select(
        *by,
        "_point",
        "_kind",
        F.last("_row", ignorenulls=True).over(running).alias("_at"),
        F.coalesce(F.sum("_n_at").over(running), F.lit(0)).alias("_cum_at"),
        F.coalesce(F.sum("_n_event").over(running), F.lit(0)).alias("_cum_event"),
        F.max(F.when(F.col("_kind") == 0, F.col("_point"))).over(whole).alias("_last"),
        F.sum("_n_at").over(whole).alias("_total"),
    )
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marker_events = F.when(F.col("_kind") == 1, F.col("_cum_event"))
    read = read.withColumn("_prev_event", F.coalesce(F.last(marker_events, ignorenulls=True).over(before), F.lit(0)))
    return read.filter(F.col("_kind") == 1).withColumnRenamed("_point", name).drop("_kind")


def survival_at(
    curve: DataFrame,
    horizons: Sequence[int],
    by: Sequence[str] = (),
    extend: bool = False,
) -> DataFrame:
    """Read the step function at day horizons.

    For horizon ``h``: survival, error and band of the last curve row with
    ``time <= h`` (1, 0, 1, 1 before the first row); ``n_risk`` is the number
    of durations >= h; ``n_event`` counts events after the previous horizon up
    to and including ``h``.  A horizon past the stratum's largest duration
    gives no row unless ``extend``, where it keeps the last values.
    """
    by = list(by)
    hs = sorted(set(int(h) for h in horizons))
    fields = ("survival", "std_err", "lower", "upper")
    read = _read_at(curve, by, F.array(*[F.lit(h) for h in hs]), "horizon", fields)
    if not extend:
        read = read.filter(F.col("horizon") <= F.col("_last"))
    seen = F.col("_at").isNotNull()
    on_day = F.when(seen & (F.col("_at.time") == F.col("horizon")), F.col("_at.n_at")).otherwise(F.lit(0))
    return read.select(
        *by,
        F.col("horizon").alias("time"),
        (F.col("_total") - F.col("_cum_at") + on_day).cast("long").alias("n_risk"),
        (F.col("_cum_event") - F.col("_prev_event")).cast("long").alias("n_event"),
        F.when(seen, F.col("_at.survival")).otherwise(F.lit(1.0)).alias("survival"),
        F.when(seen, F.col("_at.std_err")).otherwise(F.lit(0.0)).alias("std_err"),
        F.when(seen, F.col("_at.lower")).otherwise(F.lit(1.0)).alias("lower"),
        F.when(seen, F.col("_at.upper")).otherwise(F.lit(1.0)).alias("upper"),
    )


def with_repurchase_prob(curve: DataFrame) -> DataFrame:
    """Add ``repurchase_prob = 1 - survival``: the chance of having bought again."""
    return curve.withColumn("repurchase_prob", 1.0 - F.col("survival"))


def curve_points(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plot-ready step intervals from day 0.

    ``(*by, time_from, time_to, survival, lower, upper, n_censor,
    repurchase_prob)``: an origin row at day 0 with everything at 1 (unless the
    curve itself starts at 0), then one row per curve row running to the next
    row's time (NULL for the last).  One window pass: the stratum's first row
    also emits the origin row.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy("time")
    step = F.struct(
        F.col("time").alias("time_from"),
        F.lead("time").over(w).alias("time_to"),
        F.col("survival"),
        F.col("lower"),
        F.col("upper"),
        F.col("n_censor"),
    )
    origin = F.struct(
        F.lit(0).cast("int").alias("time_from"),
        F.col("time").alias("time_to"),
        F.lit(1.0).alias("survival"),
        F.lit(1.0).alias("lower"),
        F.lit(1.0).alias("upper"),
        F.lit(0).cast("long").alias("n_censor"),
    )
    opens = (F.row_number().over(w) == 1) & (F.col("time") > 0)
    staged = curve.select(*by, "time", step.alias("_step"), opens.alias("_opens"))
    rows = staged.select(
        *by,
        F.explode(
            F.when(F.col("_opens"), F.array(origin, F.col("_step"))).otherwise(F.array(F.col("_step")))
        ).alias("_p"),
    )
    return with_repurchase_prob(rows.select(*by, "_p.*"))


def curve_grid(curve: DataFrame, step: int = 30, until: int = 720, by: Sequence[str] = ()) -> DataFrame:
    """The curve read every ``step`` days from 0 to ``until``: ``(*by, day, survival, lower, upper)``.

    Before the first row the values are 1; past the last they stay at the
    last row's values.
    """
    by = list(by)
    days = F.sequence(F.lit(0), F.lit(until), F.lit(step))
    read = _read_at(curve, by, days, "day", ("survival", "lower", "upper"))
    seen = F.col("_at").isNotNull()
    return read.select(
        *by,
        "day",
        F.when(seen, F.col("_at.survival")).otherwise(F.lit(1.0)).alias("survival"),
        F.when(seen, F.col("_at.lower")).otherwise(F.lit(1.0)).alias("lower"),
        F.when(seen, F.col("_at.upper")).otherwise(F.lit(1.0)).alias("upper"),
    )


def days_to_repurchase(curve: DataFrame, share: float = 0.75, by: Sequence[str] = (), eps: float = 1e-12) -> DataFrame:
    """First curve time by which ``share`` of members have bought again, NULL if never.

    That is the smallest time with ``survival <= 1 - share`` (with a small
    tolerance, so an exact 0.25 counts).
    """
    return curve.groupBy(*by).agg(
        F.min(F.when(F.col("survival") <= 1.0 - share + eps, F.col("time"))).alias("day")
    )
