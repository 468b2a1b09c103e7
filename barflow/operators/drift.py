"""How far the values of one table have moved from those of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.metrics import totals_below, value_bounds


def distribution_gap(values: DataFrame, baseline: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Largest difference between the cumulative shares of each group and of the baseline.

    ``values`` has ``by`` and a value per row, ``baseline`` a value per row. NULL and NaN
    don't count. One row per group: ``rows`` counts its values, ``drift`` is NULL if either
    side has none.

    Between two neighbouring values of a group its own share stands still, so the largest
    difference lies at one of its values: with that value included on both sides, or on neither.
    """
    v = F.when(~F.isnan(value), F.col(value)).alias("_v")
    groups = values.groupBy(*by).agg(F.count(v).alias("rows"))
    ours = values.select(*by, v).where("_v IS NOT NULL").groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    base = baseline.select(v).where("_v IS NOT NULL").groupBy("_v").agg(F.count(F.lit(1)).alias("_m"))
    total = base.agg(F.sum("_m")).first()[0]
    if total is None:
        return groups.withColumn("drift", F.lit(None).cast("double"))
    both = base.unionByName(ours.select("_v", F.lit(0).cast("long").alias("_m"))).groupBy("_v").agg(
        F.sum("_m").alias("_m")).withColumn("_all", F.lit(1))
    bounds = value_bounds(both, "_v")
    theirs = totals_below(both, ["_all"], "_v", "_m", bounds).select("_v", "_m", F.col("_below").alias("_base_below"))
    placed = totals_below(ours, by, "_v", "_n", bounds).join(theirs, "_v").join(groups, by)
    before = F.col("_below") / F.col("rows") - F.col("_base_below") / F.lit(total)
    after = (F.col("_below") + F.col("_n")) / F.col("rows") - (F.col("_base_below") + F.col("_m")) / F.lit(total)
    gaps = placed.groupBy(*by).agg(F.max(F.greatest(F.abs(before), F.abs(after))).alias("drift"))
    return groups.join(gaps, by, "left")
