"""Exact quantiles of many groups at once, however large a group is.

Every group's range of values is cut into buckets, and all rows are counted by group and
bucket. The bucket that holds the wanted rank becomes the new range, until it is small
enough to be sorted. All groups and ranks narrow in the same passes, and a pass shuffles
counts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import materialize

#: Values that one task may sort for a group at the end, and buckets per group and pass.
SORT_ROWS = 1_000_000
BUCKETS = 1024


def _same(a: str, b: str, columns: list[str]) -> Column:
    """Whether two rows agree in ``columns``; missing values are equal."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return condition


def _inside(rows: DataFrame, wanted: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The rows that lie in a range that is still searched, with that range."""
    ranges = wanted.select(*groups, "_low", "_high").distinct().alias("w")
    found = rows.alias("r").join(ranges, _same("r", "w", groups) & F.col(f"r.{value}").between(F.col("w._low"), F.col("w._high")))
    return found.select(*[f"r.{c}" for c in groups], F.col(f"r.{value}").alias("_value"), "w._low", "w._high")


def exact_quantiles(rows: DataFrame, groups: list[str], value: str, shares: list[float]) -> DataFrame:
    """``groups``, ``share`` and ``quantile`` for each of ``shares``, interpolated between neighbours.

    With a group's n values sorted and numbered from 0, quantile p lies at p (n - 1). Missing values
    and NaN are left out, and so are groups without any other; values must be finite. ``rows`` are
    read in every pass, so they should be stored.
    """
    rows = rows.select(*groups, F.col(value).cast("double").alias(value)).filter(F.col(value).isNotNull() & ~F.isnan(value))
    sizes = rows.groupBy(*groups).agg(F.min(value).alias("_low"), F.max(value).alias("_high"), F.count("*").alias("_rows"))
    place = F.col("share") * (F.col("_rows") - 1)
    wanted = sizes.withColumn("share", F.explode(F.array(*map(F.lit, shares)))).withColumn("_part", place - F.floor(place))
    wanted = wanted.withColumn("_upper", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_rank", F.when(F.col("_upper") == 0, F.floor(place)).otherwise(F.ceil(place)))
    wanted = materialize(wanted, "wanted")
    where = [*groups, "_low", "_high"]
    keep = [*groups, "share", "_part", "_upper"]

    large = (F.col("_rows") > SORT_ROWS) & (F.col("_low") < F.col("_high"))
    while wanted.filter(large).limit(1).count():
        searched = wanted.filter(large)
        bucket = F.floor((F.col("_value") - F.col("_low")) / (F.col("_high") - F.col("_low")) * BUCKETS)
        counts = _inside(rows, searched, groups, value).groupBy(*where, bucket.alias("_bucket")).agg(
            F.count("*").alias("_in"), F.min("_value").alias("_least"), F.max("_value").alias("_most"))
        earlier = Window.partitionBy(*where).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("_in").over(earlier), F.lit(0)))
        hit = (F.col("w._rank") >= F.col("c._before")) & (F.col("w._rank") < F.col("c._before") + F.col("c._in"))
        narrowed = searched.alias("w").join(counts.alias("c"), _same("w", "c", where) & hit).select(
            *[f"w.{c}" for c in keep], F.col("c._least").alias("_low"), F.col("c._most").alias("_high"), F.col("c._in").alias("_rows"),
            (F.col("w._rank") - F.col("c._before")).alias("_rank"))
        wanted = materialize(wanted.filter(~large).unionByName(narrowed), "wanted")

    rank = F.row_number().over(Window.partitionBy(*where).orderBy("_value")) - 1
    ranked = _inside(rows, wanted.filter("_low < _high"), groups, value).withColumn("_rank", rank)
    found = wanted.filter("_low < _high").alias("w").join(ranked.alias("c"), _same("w", "c", [*where, "_rank"])).select(*[f"w.{c}" for c in keep], "c._value")
    ends = found.unionByName(wanted.filter("_low = _high").select(*keep, F.col("_low").alias("_value")))
    lower, upper = F.min("_value"), F.max("_value")
    return ends.groupBy(*groups, "share").agg((lower + (upper - lower) * F.first("_part")).alias("quantile"))
