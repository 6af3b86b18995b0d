"""Profiles of the raw readings, for data exploration: measures by label, and how often machines report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.operators.quantiles import exact_quantiles
from wearcast.operators.series import CHUNK, assign_chunks
from wearcast.session import materialize
from wearcast.sources.readings import nan_to_null
from wearcast.spec import FeatureSpec

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def measure_profile_by_label(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Missing values, mean, spread and exact quartiles of each measure, for each label apart.

    All rows count as they came. NaN is missing; a missing label is the group ``none``.
    """
    label = F.coalesce(F.col(spec.label).cast("string"), F.lit("none")).alias("label")
    values = [F.struct(F.lit(m).alias("measure"), nan_to_null(F.col(m).cast("double")).alias("value")) for m in spec.measures]
    rows = materialize(readings.select(label, F.inline(F.array(*values))), "measures")
    summary = rows.groupBy("measure", "label").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_missing"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    quartiles = exact_quantiles(rows, ["measure", "label"], "value", list(QUARTILES.values())).groupBy("measure", "label").agg(
        *[F.max(F.when(F.col("share") == share, F.col("quantile"))).alias(name) for name, share in QUARTILES.items()])
    return summary.join(quartiles, ["measure", "label"], "left").select(
        "measure", "label", "n_rows", "n_missing", "mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def reporting_intervals(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """How often each machine reports: the median and the longest time between neighbouring distinct timestamps.

    Rows without machine or time are left out. Readings of the same time add no interval.
    """
    key, ts = spec.key, spec.ts
    valid = readings.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    times, n_hot = assign_chunks(valid.groupBy(key, ts).count(), spec)
    times = materialize(times, "times")
    ordered = Window.partitionBy(key, CHUNK).orderBy(ts)
    gaps = times.select(key, F.lag(ts).over(ordered).alias("_from"), F.col(ts).alias("_to"))
    if n_hot:  # from the last time of a chunk to the first of the next
        ends = times.groupBy(key, CHUNK).agg(F.min(ts).alias("_to"), F.max(ts).alias("_last"))
        between = ends.select(key, F.lag("_last").over(Window.partitionBy(key).orderBy(CHUNK)).alias("_from"), "_to")
        gaps = gaps.unionByName(between)
    gaps = materialize(gaps.filter(F.col("_from").isNotNull()).select(
        key, (F.timestamp_diff("MICROSECOND", F.col("_from"), F.col("_to")) / 1_000_000).alias("interval")), "intervals")

    machines = times.groupBy(key).agg(F.sum("count").alias("n_readings"), F.count("*").alias("n_times"), F.min(ts).alias("first_time"), F.max(ts).alias("last_time"))
    longest = gaps.groupBy(key).agg(F.max("interval").alias("longest_interval_s"))
    median = exact_quantiles(gaps, [key], "interval", [0.5]).select(key, F.col("quantile").alias("median_interval_s"))
    return machines.join(median, key, "left").join(longest, key, "left").select(
        key, "n_readings", "n_times", "first_time", "last_time", "median_interval_s", "longest_interval_s")


def failure_episodes(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Unbroken runs of a machine's readings with a failure: their length, and the time since the one before.

    Readings without time, machine or label are left out and end no episode. Machines with many
    readings are cut into chunks; a table with one row per chunk tells what came before and after it.
    """
    key, ts, label = spec.key, spec.ts, spec.label
    valid = readings.filter(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(label).isNotNull()).select(key, ts, *spec.row_id, label)
    chunked, _ = assign_chunks(valid, spec)
    forth = Window.partitionBy(key, CHUNK).orderBy(*spec.order)
    back = Window.partitionBy(key, CHUNK).orderBy(*[F.desc(c) for c in spec.order])
    failed, earlier = F.col(label) == 1, (Window.unboundedPreceding, -1)
    rows = chunked.withColumns({"_row": F.row_number().over(forth), "_before": F.lag(ts).over(forth), "_failed_before": F.lag(failed).over(forth),
                                "_last_failure": F.last(F.when(failed, F.col(ts)), ignorenulls=True).over(forth.rowsBetween(*earlier))})
    end = F.when(~failed, F.struct("_row", F.col(ts).alias("_at"), "_before"))
    rows = materialize(rows.withColumn("_end", F.last(end, ignorenulls=True).over(back.rowsBetween(*earlier))), "failure-rows")

    chunks = rows.groupBy(key, CHUNK).agg(
        F.count("*").alias("_n"), F.max(ts).alias("_last"), F.max(F.when(failed, F.col(ts))).alias("_failure"),
        F.max_by(failed, "_row").alias("_ends_failed"), F.min(end).alias("_first_end"))
    order = Window.partitionBy(key).orderBy(CHUNK)
    before, whole = order.rowsBetween(*earlier), Window.partitionBy(key)
    after = Window.partitionBy(key).orderBy(F.desc(CHUNK)).rowsBetween(*earlier)
    chunks = chunks.withColumns({"_start": F.coalesce(F.sum("_n").over(before), F.lit(0)), "_chunk_before": F.lag("_last").over(order)})
    later_end = F.when(F.col("_first_end").isNotNull(), F.struct(
        (F.col("_start") + F.col("_first_end._row")).alias("_row"), F.col("_first_end._at").alias("_at"),
        F.coalesce("_first_end._before", "_chunk_before").alias("_before")))
    chunks = chunks.select(
        key, CHUNK, "_start", F.lag("_ends_failed").over(order).alias("_goes_on"), F.last("_failure", ignorenulls=True).over(before).alias("_earlier_failure"),
        F.last(later_end, ignorenulls=True).over(after).alias("_later_end"), F.sum("_n").over(whole).alias("_total"), F.max("_last").over(whole).alias("_machine_last"))

    starts = rows.filter(failed & ~F.coalesce("_failed_before", F.lit(False))).join(chunks, [key, CHUNK])
    starts = starts.filter(F.col("_failed_before").isNotNull() | ~F.coalesce("_goes_on", F.lit(False)))
    own = F.col("_end").isNotNull()
    recovered = F.when(own, F.col("_end._at")).otherwise(F.col("_later_end._at"))
    end_row = F.coalesce(F.col("_start") + F.col("_end._row"), F.col("_later_end._row"), F.col("_total") + 1)
    last_failure = F.when(own, F.col("_end._before")).when(recovered.isNotNull(), F.col("_later_end._before")).otherwise(F.col("_machine_last"))
    since = F.timestamp_diff("MICROSECOND", F.coalesce("_last_failure", "_earlier_failure"), F.col(ts)) / 1_000_000
    return starts.select(
        F.col(spec.row_id[0]).alias("first_reading_id"), key, F.col(ts).alias("started_at"), last_failure.alias("last_failure_at"),
        (end_row - F.col("_start") - F.col("_row")).cast("bigint").alias("n_readings"), recovered.alias("recovered_at"), since.alias("since_previous_s"))


# Plain SQL (DuckDB dialect) stating what the profiles return; tests compare the Spark results with it.
MEASURE_PROFILE_SQL = """
WITH rows AS (
    SELECT coalesce(CAST(failure_event_occurred AS VARCHAR), 'none') AS label, unnest([
        {'measure': 'sensor_1', 'value': sensor_1}, {'measure': 'sensor_2', 'value': sensor_2},
        {'measure': 'sensor_3', 'value': sensor_3}, {'measure': 'pressure_setting', 'value': pressure_setting},
        {'measure': 'temperature_setting', 'value': temperature_setting}], recursive := true)
    FROM sensor_readings),
known AS (SELECT measure, label, CASE WHEN NOT isnan(value) THEN value END AS value FROM rows)
SELECT measure, label, count(*) AS n_rows, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM known GROUP BY measure, label
"""
REPORTING_INTERVALS_SQL = """
WITH times AS (
    SELECT machine_id, timestamp, count(*) AS n FROM sensor_readings
    WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY machine_id, timestamp),
gaps AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp)) AS gap
    FROM times)
SELECT machine_id, CAST(sum(n) AS BIGINT) AS n_readings, count(*) AS n_times, min(timestamp) AS first_time,
    max(timestamp) AS last_time, quantile_cont(gap / 1e6, 0.5) AS median_interval_s, max(gap) / 1e6 AS longest_interval_s
FROM gaps GROUP BY machine_id
"""
FAILURE_EPISODES_SQL = """
WITH rows AS (
    SELECT *, row_number() OVER machine AS n, lead(timestamp) OVER machine AS next_at,
        row_number() OVER machine - sum(failure_event_occurred) OVER (machine ROWS UNBOUNDED PRECEDING) AS episode
    FROM sensor_readings
    WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL AND failure_event_occurred IS NOT NULL
    WINDOW machine AS (PARTITION BY machine_id ORDER BY timestamp, reading_id)),
episodes AS (
    SELECT arg_min(reading_id, n) AS first_reading_id, machine_id, min(timestamp) AS started_at,
        max(timestamp) AS last_failure_at, count(*) AS n_readings, max(struct_pack(n := n, at := next_at)).at AS recovered_at
    FROM rows WHERE failure_event_occurred = 1 GROUP BY machine_id, episode)
SELECT *, (epoch_us(started_at) - epoch_us(lag(last_failure_at) OVER (PARTITION BY machine_id ORDER BY started_at, last_failure_at, first_reading_id))) / 1e6
    AS since_previous_s
FROM episodes
"""
