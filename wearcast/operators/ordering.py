"""Exact global order statistics without a single-task window over the data.

A plain ``row_number()`` over an unpartitioned window sends every row to one
task. The helpers here only ever rank small tables: counts per time bucket or
per machine, and finally the rows of one bucket that is narrowed until it is
small. Everything else is a filter against the key found that way.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wearcast.session import materialize

# Rows one task may rank at the end of a selection.
SELECT_TASK_ROWS = 1_000_000
# Buckets per narrowing step of the selection.
SELECT_BUCKETS = 2048


def _ts_literal(value) -> Column:
    """A wall-clock literal, built from text so no time zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _distance(low, column: str) -> Column:
    """How far a time (in microseconds) or an integer lies above ``low``."""
    if hasattr(low, "isoformat"):
        return F.timestamp_diff("MICROSECOND", _ts_literal(low), F.col(column))
    return F.col(column) - F.lit(low)


def _bucket_of(rows: DataFrame, k: int, bucket: Column) -> tuple[DataFrame, int, int, object]:
    """The rows of the bucket that holds the k-th row, its rank in there, their number, and the bucket."""
    for value, size in sorted(map(tuple, rows.groupBy(bucket.alias("b")).count().collect())):
        if size >= k:
            break
        k -= size
    return rows.filter(bucket == F.lit(value)), k, size, value


def _narrow_text(rows: DataFrame, k: int, n: int, column: str) -> tuple[DataFrame, int, int]:
    """Search character by character; a text that has ended is its own bucket."""
    known = ""
    while n > SELECT_TASK_ROWS:
        rows, k, n, start = _bucket_of(rows, k, F.substring(column, 1, len(known) + 1))
        if start == known:
            break
        known = start
    return rows, k, n


def _narrow_number(rows: DataFrame, k: int, n: int, column: str) -> tuple[DataFrame, int, int]:
    """Search the range of a time or an integer in up to ``SELECT_BUCKETS`` equal parts."""
    while n > SELECT_TASK_ROWS:
        low, high = rows.agg(F.min(column), F.max(column)).first()
        if low == high:
            break
        span = (high - low) // dt.timedelta(microseconds=1) if isinstance(low, dt.datetime) else high - low
        width = span // SELECT_BUCKETS + 1
        rows, k, n, _ = _bucket_of(rows, k, F.floor(_distance(low, column) / F.lit(width)).cast("long"))
    return rows, k, n


def kth_by_time(df: DataFrame, k: int, ts: str, ties: list[str], n: int | None = None) -> tuple:
    """Order key ``(ts, *ties)`` of the k-th row (1-based) of ``df`` in that order.

    The times are cut into buckets; bucket counts locate the one that holds the k-th row, and
    the search goes on in there, first by time and then by each of ``ties``, until at most
    ``SELECT_TASK_ROWS`` rows are left. These are ranked in one task. More than that are only
    ranked where they agree in all columns.
    """
    n = df.count() if n is None else n
    if not 1 <= k <= n:
        raise ValueError(f"k={k} outside 1..{n}")
    rows = df.select(ts, *ties)
    for column in (ts, *ties):
        narrow = _narrow_text if isinstance(df.schema[column].dataType, StringType) else _narrow_number
        rows, k, n = narrow(rows, k, n, column)
    if n > SELECT_TASK_ROWS:
        return tuple(rows.first())
    rank = F.row_number().over(Window.orderBy(ts, *ties))
    return tuple(rows.withColumn("_rank", rank).filter(F.col("_rank") == k).drop("_rank").first())


def first_share(fraction: float, n: int) -> int:
    """floor(fraction * n), exact for decimal fractions such as 0.8."""
    return math.floor(Fraction(repr(fraction)) * n)


def key_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def literal_struct(values: tuple, like: DataFrame, cols: list[str]) -> Column:
    types = {f.name: f.dataType for f in like.schema.fields}
    fields = []
    for v, c in zip(values, cols):
        lit = _ts_literal(v) if hasattr(v, "isoformat") and types[c].simpleString() == "timestamp_ntz" else F.lit(v)
        fields.append(lit.cast(types[c]).alias(c))
    return F.struct(*fields)


def prefix_offsets(counts: DataFrame, order: list[str], count_col: str = "count") -> DataFrame:
    """Add ``_offset``: the total of ``count_col`` over all earlier rows.

    The rows are spread over ranges of ``order``. Each range is summed on its own, on top of the
    totals of the ranges before it; only these totals, one per range, meet in one task.
    """
    ranged = counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "ranges")  # the ranges are drawn from a sample, so they must not be drawn again
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(count_col).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.col("_start") + F.coalesce(F.sum(count_col).over(inside), F.lit(0))).cast("long")
    return ranged.join(F.broadcast(totals), "_range").withColumn("_offset", offset).drop("_range", "_start")


def global_positions(df: DataFrame, key: str, machine_row: str = "machine_row") -> DataFrame:
    """``position``: rank over the whole table in (key, per-machine order).

    ``machine_row`` must already rank rows inside each machine. Machine
    totals are offset by a running sum over the per-machine count table.
    """
    counts = df.groupBy(key).count()
    offsets = prefix_offsets(counts, [key]).select(key, "_offset")
    out = df.join(offsets, key)
    return out.withColumn("position", (F.col("_offset") + F.col(machine_row)).cast("long")).drop("_offset")


def cut_by_time(df: DataFrame, fraction: float, ts: str, ties: list[str]) -> Column | None:
    """Condition true for the first floor(fraction * n) rows in (ts, *ties) order."""
    n = df.count()
    k = first_share(fraction, n)
    if k <= 0:
        return None
    cut = kth_by_time(df, k, ts, ties, n)
    cols = [ts, *ties]
    return key_struct(cols) <= literal_struct(cut, df, cols)


def cut_by_key_then_time(df: DataFrame, fraction: float, key: str, ts: str, ties: list[str]) -> Column | None:
    """Condition true for the first floor(fraction * n) rows in (key, ts, *ties) order."""
    counts = df.groupBy(key).count()
    n = counts.agg(F.sum("count")).first()[0] or 0
    k = first_share(fraction, n)
    if k <= 0:
        return None
    offs = prefix_offsets(counts, [key])
    hit = offs.filter((F.col("_offset") < k) & (F.col("_offset") + F.col("count") >= k)).first()
    machine, before = hit[key], hit["_offset"]
    inner = df.filter(F.col(key) == F.lit(machine))
    cut = kth_by_time(inner, k - before, ts, ties, hit["count"])
    cols = [key, ts, *ties]
    return key_struct(cols) <= literal_struct((machine, *cut), df, cols)
