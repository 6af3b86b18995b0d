"""Point-in-time lookup: the last readings that a machine had before given moments.

Moments and readings are put into one ordered series per machine, cut into chunks like
every series of this library. A running count numbers the readings and tells each moment
how many there were before it. The readings are then packed into blocks of ``n`` by that
number, so a moment finds its last ``n`` readings in two blocks, however long the
machine's series is, and no machine is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.operators.series import CHUNK, assign_chunks
from wearcast.session import materialize
from wearcast.spec import FeatureSpec

COUNT = "n_earlier"
EARLIER = "earlier"


def _numbered(readings: DataFrame, moments: DataFrame, id_col: str, spec: FeatureSpec) -> DataFrame:
    """One series of readings and moments: ``_number`` counts the readings so far, ``_ff__m`` is a measure's last known value."""
    rows = readings.select(spec.key, spec.ts, *spec.row_id, *spec.measures, F.lit(1).alias("_reading"), F.lit(None).cast(moments.schema[id_col].dataType).alias(id_col))
    points = moments.select(spec.key, spec.ts, F.lit(0).alias("_reading"), id_col)
    both, n_hot = assign_chunks(rows.unionByName(points, allowMissingColumns=True), spec)
    # moments stand before the readings of the same time, which are not earlier
    order = [spec.ts, "_reading", *spec.row_id]
    so_far = Window.partitionBy(spec.key, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    fills = {f"_ff__{m}": F.last(m, ignorenulls=True).over(so_far) for m in spec.measures}
    series = both.withColumns({"_number": F.sum("_reading").over(so_far), **fills}).drop(*spec.measures)
    series = materialize(series, "numbered")
    if not n_hot:
        return series
    ends = series.groupBy(spec.key, CHUNK).agg(F.max("_number").alias("_rows"), F.max_by(F.struct(*fills), F.struct(*order)).alias("_last"))
    before = Window.partitionBy(spec.key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carries = materialize(ends.select(spec.key, CHUNK, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
                                      *[F.last(f"_last.{c}", ignorenulls=True).over(before).alias(f"_carry{c}") for c in fills]), "carries")
    joined = series.join(carries, [spec.key, CHUNK])
    return joined.withColumns({"_number": F.col("_number") + F.col("_start"), **{c: F.coalesce(c, f"_carry{c}") for c in fills}})


def earlier_readings(readings: DataFrame, moments: DataFrame, id_col: str, spec: FeatureSpec, n: int) -> DataFrame:
    """For each row of ``moments(id_col, key, ts)`` the machine's readings before that time.

    Returns ``id_col``, ``n_earlier`` (their number, of all) and ``earlier``: the last ``n`` of them,
    oldest first, each a struct of the measures. A missing value is the last known one before it, and
    missing only where there is none. Readings of the same time or later never matter.

    ``readings`` need a machine and a time each, and order by time, then ``spec.row_id``. Repeated
    readings count each time. A moment without a machine or time has no readings before it.
    """
    series = _numbered(readings, moments, id_col, spec)
    block = F.floor((F.col("_number") - 1) / n)
    values = F.struct("_number", *[F.col(f"_ff__{m}").alias(m) for m in spec.measures])
    blocks = series.filter("_reading = 1").groupBy(spec.key, block.alias("_block")).agg(F.collect_list(values).alias("_values"))
    points = series.filter("_reading = 0").select(spec.key, id_col, F.col("_number").alias(COUNT))
    last = F.floor((F.col(COUNT) - 1) / n)
    wanted = points.withColumn("_block", F.explode(F.array(last - 1, last)))
    found = wanted.join(blocks, [spec.key, "_block"], "left").groupBy(id_col).agg(
        F.max(COUNT).alias(COUNT), F.sort_array(F.flatten(F.collect_list("_values"))).alias("_values"))
    near = F.filter("_values", lambda v: (v["_number"] <= F.col(COUNT)) & (v["_number"] > F.col(COUNT) - n))
    return found.select(id_col, COUNT, F.transform(near, lambda v: F.struct(*[v[m].alias(m) for m in spec.measures])).alias(EARLIER))
