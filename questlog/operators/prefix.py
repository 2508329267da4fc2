"""Running (prefix) aggregates per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; a load-test account holding a third of the log would then be
processed by a single core.  ``prefix_scan`` splits each key's ordered rows
into time buckets and computes the running aggregate in two levels:

1. inside each ``(key, bucket)`` with a window (parallel across buckets);
2. across buckets, from one summary row per ``(key, bucket)``: a window over
   those small summaries gives what every earlier bucket contributes.

The summary is joined back on ``(key, bucket)``, the same keys the rows are
already hash-partitioned by, so the large side is not shuffled again.  Only
associative aggregates are offered: ``max`` (also the "last value" of anything
that grows with the order, e.g. a ``struct(ts, id, value)``) and ``sum``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out`` = ``agg`` of ``value`` over earlier rows.

    ``inclusive`` also counts the current row.  Rows where ``value`` is NULL
    contribute nothing.
    """

    out: str
    value: Column
    agg: str = "max"
    inclusive: bool = True


def _agg(name: str, c: Column) -> Column:
    if name == "max":
        return F.max(c)
    if name == "sum":
        return F.sum(c)
    raise ValueError(f"unsupported running aggregate {name!r}")


def _combine(name: str, local: Column, carry: Column) -> Column:
    if name == "max":
        return F.greatest(local, carry)
    # sum: a missing side contributes nothing, but keep NULL when both are missing
    return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))


def prefix_scan(df: DataFrame, key: str, bucket: str, order: list[str],
                specs: list[Running]) -> DataFrame:
    """Add one column per spec with the running aggregate of ``key``'s rows in ``order``.

    ``bucket`` names a column that must not decrease along ``order`` within a
    key (for example a time bucket of the ordering timestamp).  Keeping the
    same bucket column across several scans lets later scans reuse the
    partitioning by ``(key, bucket)`` instead of shuffling again.
    """
    staged = df
    for i, spec in enumerate(specs):
        staged = staged.withColumn(f"_v{i}", spec.value)

    ordered = Window.partitionBy(key, bucket).orderBy(*order)
    incl = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = ordered.rowsBetween(Window.unboundedPreceding, -1)
    local = staged
    for i, spec in enumerate(specs):
        frame = incl if spec.inclusive else excl
        local = local.withColumn(f"_l{i}", _agg(spec.agg, F.col(f"_v{i}")).over(frame))

    summary = staged.groupBy(key, bucket).agg(
        *[_agg(spec.agg, F.col(f"_v{i}")).alias(f"_b{i}") for i, spec in enumerate(specs)])
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, bucket, *[
        _agg(spec.agg, F.col(f"_b{i}")).over(earlier).alias(f"_c{i}") for i, spec in enumerate(specs)])

    joined = local.join(carry, [key, bucket], "left")
    for i, spec in enumerate(specs):
        joined = joined.withColumn(spec.out, _combine(spec.agg, F.col(f"_l{i}"), F.col(f"_c{i}")))
    drop = [f"_{p}{i}" for i in range(len(specs)) for p in ("v", "l", "c")]
    return joined.drop(*drop)
