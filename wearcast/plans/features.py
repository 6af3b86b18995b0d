"""The training feature table and the reports built around it.

``build_feature_table`` is the training recipe: valid readings, per-machine
gap fills, calendar fields, 10-reading rolling statistics and lags, and the
final filter that keeps only rows with a label and complete history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.calendar import calendar_columns
from wearcast.operators import series
from wearcast.sources.readings import null_profile, valid_readings
from wearcast.spec import CALENDAR, FeatureSpec


def _input_columns(spec: FeatureSpec) -> list[str]:
    return [*spec.row_id, spec.ts, spec.key, *spec.filled, *spec.texts, spec.label]


def feature_table_columns(spec: FeatureSpec) -> list[str]:
    """Output columns of the feature table, in order."""
    return [*spec.row_id, spec.ts, spec.key, *spec.filled, *spec.texts, *CALENDAR, *spec.derived_columns(), spec.label]


def complete_condition(spec: FeatureSpec) -> tuple[Column, Column]:
    """(has label, has full history): the two halves of the final row filter."""
    has_label = F.col(spec.label).isNotNull()
    has_history = F.lit(True)
    for c in spec.derived_columns():
        has_history = has_history & F.col(c).isNotNull()
    return has_label, has_history


def derived_series(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """Every valid reading with filled measures, calendar, rolling and lag values.

    Nothing is dropped yet: unlabelled rows and rows without full history are
    still history for later rows of their machine.
    """
    valid = valid_readings(readings.select(*_input_columns(spec)), spec)
    out = series.series_features(valid, spec, with_derived=True, materialize_fn=materialize_fn)
    return out.withColumns(calendar_columns(F.col(spec.ts)))


def latest_rows(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """The features of each machine's last reading, labelled or not, where it has full history."""
    full = derived_series(readings, spec, materialize_fn)
    row = F.struct(*[F.col(c) for c in feature_table_columns(spec)])
    last = full.groupBy(spec.key).agg(F.max_by(row, F.struct(*[F.col(c) for c in spec.order])).alias("_last")).select("_last.*")
    return last.filter(complete_condition(spec)[1])


def build_feature_table(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """The model's feature table: one row per labelled reading with complete history."""
    full = derived_series(readings, spec, materialize_fn)
    has_label, has_history = complete_condition(spec)
    return full.filter(has_label & has_history).select(*feature_table_columns(spec))


def drop_audit(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """Rows in, dropped and kept by the final row filter, in one pass."""
    full = derived_series(readings, spec, materialize_fn)
    has_label, has_history = complete_condition(spec)
    kept = has_label & has_history
    return full.agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(~kept).alias("n_dropped"),
        F.count_if(kept).alias("n_kept"),
    ).select(*[F.col(c).cast("bigint") for c in ("n_in", "n_dropped", "n_kept")])


def dropped_rows(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """Each reading the final filter removes, with the reason."""
    full = derived_series(readings, spec, materialize_fn)
    has_label, has_history = complete_condition(spec)
    return full.filter(~(has_label & has_history)).select(
        *spec.row_id, spec.key,
        (~has_label).alias("missing_label"), (~has_history).alias("missing_history"),
    )


def calendar_features(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Hour, weekday (Monday 0) and month of each timestamped reading."""
    rows = readings.filter(F.col(spec.ts).isNotNull())
    return rows.select(*spec.row_id, *calendar_columns(F.col(spec.ts)).values()).toDF(*spec.row_id, *CALENDAR)


def forward_fill(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    valid = valid_readings(readings.select(*spec.row_id, spec.ts, spec.key, *spec.measures), spec)
    return series.forward_fill(valid, spec, materialize_fn).select(*spec.row_id, *spec.measures)


def backward_fill(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    valid = valid_readings(readings.select(*spec.row_id, spec.ts, spec.key, *spec.measures), spec)
    return series.backward_fill(valid, spec, materialize_fn).select(*spec.row_id, *spec.measures)


def gap_fill(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """Forward within the machine, then backward, then the whole-table mean."""
    valid = valid_readings(readings.select(*_input_columns(spec)), spec)
    out = series.series_features(valid, spec, with_derived=False, materialize_fn=materialize_fn)
    return out.select(*spec.row_id, spec.key, spec.ts, *spec.measures, spec.label)


def fallback_means(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """Per measure: the mean after forward and backward fill, and the rows it fills.

    Rows still missing after both fills are exactly the rows of machines that
    never report the measure, so their count comes from per-machine totals.
    """
    valid = valid_readings(readings.select(*_input_columns(spec)), spec)
    filled = series.forward_fill(valid, spec, materialize_fn)
    # after the forward fill only a machine's leading gap is left; the backward
    # fill gives it the machine's first known value
    per_machine = filled.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(m).alias(f"_known__{m}") for m in spec.measures],
        *[F.sum(m).alias(f"_sum__{m}") for m in spec.measures],
        *[F.min_by(m, F.when(F.col(m).isNotNull(), F.struct(*[F.col(c) for c in spec.order]))).alias(f"_first__{m}")
          for m in spec.measures],
    )
    aggs = []
    for m in spec.measures:
        lead = F.col("_rows") - F.col(f"_known__{m}")
        has = F.col(f"_first__{m}").isNotNull()
        total = F.sum(F.when(has, F.col(f"_sum__{m}") + lead * F.col(f"_first__{m}")))
        rows = F.sum(F.when(has, F.col("_rows")))
        aggs.append((total / rows).alias(f"mean__{m}"))
        aggs.append(F.sum(F.when(~has, F.col("_rows")).otherwise(0)).alias(f"n__{m}"))
    wide = per_machine.agg(*aggs)
    rows = [
        F.struct(F.lit(m).alias("measure"), F.col(f"mean__{m}").cast("double").alias("mean_after_fill"),
                 F.col(f"n__{m}").cast("bigint").alias("n_mean_filled"))
        for m in spec.measures
    ]
    return wide.select(F.inline(F.array(*rows)))


def null_profile_raw(readings: DataFrame) -> DataFrame:
    return null_profile(readings)


def null_profile_after_fill(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    filled = gap_fill(readings, spec, materialize_fn)
    return null_profile(filled, [spec.ts, spec.key, *spec.measures, spec.label])


def rolling_stats(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    full = derived_series(readings, spec, materialize_fn)
    return full.select(*spec.row_id, *spec.roll_columns())


def lag_features(readings: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    full = derived_series(readings, spec, materialize_fn)
    return full.select(*spec.row_id, *spec.lag_columns())


def column_roles(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Type and role of each model input column of a feature table.

    Only the schema is read; the rows are never scanned.
    """
    types = {f.name: f.dataType for f in features.schema.fields}
    spark = features.sparkSession
    rows = []
    for i, c in enumerate(spec.feature_columns(), start=1):
        t = types[c]
        name = t.simpleString()
        if name in ("string",):
            role = "categorical"
        elif name in ("tinyint", "smallint", "int", "bigint", "float", "double") or name.startswith("decimal"):
            role = "numeric"
        else:
            role = "other"
        rows.append((c, name, role, i))
    return spark.createDataFrame(rows, "column_name string, data_type string, role string, position int")


# ---------------------------------------------------------------------------
# Plain SQL (DuckDB dialect) stating what the queries above return, with
# one plain window per machine. Tests compare the Spark results with it.
# ---------------------------------------------------------------------------
_M = ("sensor_1", "sensor_2", "sensor_3", "pressure_setting", "temperature_setting")
_W = "PARTITION BY machine_id ORDER BY timestamp, reading_id"


def _valid_sql() -> str:
    measures = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in _M)
    return (f"SELECT reading_id, timestamp, machine_id, {measures}, failure_event_occurred "
            "FROM sensor_readings WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL")


def _ffill_sql() -> str:
    fills = ", ".join(
        f"coalesce({m}, last_value({m} IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {m}"
        for m in _M)
    return f"SELECT reading_id, timestamp, machine_id, {fills}, failure_event_occurred FROM valid"


def _bfill_expr(m: str, src: str = "") -> str:
    return (f"first_value({m} IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")


def _gap_sql() -> str:
    two = ", ".join(f"coalesce({m}, {_bfill_expr(m)}) AS {m}" for m in _M)
    means = ", ".join(f"coalesce({m}, avg({m}) OVER ()) AS {m}" for m in _M)
    return (f"WITH valid AS ({_valid_sql()}), ff AS ({_ffill_sql()}), "
            f"fb AS (SELECT reading_id, timestamp, machine_id, {two}, failure_event_occurred FROM ff) "
            f"SELECT reading_id, machine_id, timestamp, {means}, failure_event_occurred FROM fb")


def _derived_sql() -> str:
    cols = []
    for m in _M:
        frame = f"({_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
        cols += [f"avg({m}) OVER {frame} AS {m}_roll_mean", f"stddev_samp({m}) OVER {frame} AS {m}_roll_std",
                 f"min({m}) OVER {frame} AS {m}_roll_min", f"max({m}) OVER {frame} AS {m}_roll_max"]
    for m in _M:
        cols += [f"lag({m}, {k}) OVER ({_W}) AS {m}_lag_{k}" for k in (1, 3, 5)]
    cal = ("CAST(hour(timestamp) AS INTEGER) AS hour_of_day, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week, "
           "CAST(month(timestamp) AS INTEGER) AS month")
    return (f"WITH g AS ({_gap_sql()}) SELECT reading_id, timestamp, machine_id, {', '.join(_M)}, {cal}, "
            f"{', '.join(cols)}, failure_event_occurred FROM g")


_ROLL = [f"{m}_roll_{s}" for m in _M for s in ("mean", "std", "min", "max")]
_LAG = [f"{m}_lag_{k}" for m in _M for k in (1, 3, 5)]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ["failure_event_occurred", *_ROLL, *_LAG])
_HISTORY = " AND ".join(f"{c} IS NOT NULL" for c in [*_ROLL, *_LAG])

# every valid reading with filled measures, calendar, rolling and lag values
DERIVED_SERIES_SQL = _derived_sql()
FEATURE_TABLE_SQL = f"SELECT * FROM ({DERIVED_SERIES_SQL}) d WHERE {_COMPLETE}"
GAP_FILL_SQL = _gap_sql()
FORWARD_FILL_SQL = (f"WITH valid AS ({_valid_sql()}), ff AS ({_ffill_sql()}) "
                    f"SELECT reading_id, {', '.join(_M)} FROM ff")
BACKWARD_FILL_SQL = (f"WITH valid AS ({_valid_sql()}) SELECT reading_id, "
                     + ", ".join(f"coalesce({m}, {_bfill_expr(m)}) AS {m}" for m in _M) + " FROM valid")
ROLLING_STATS_SQL = f"SELECT reading_id, {', '.join(_ROLL)} FROM ({DERIVED_SERIES_SQL}) d"
LAG_FEATURES_SQL = f"SELECT reading_id, {', '.join(_LAG)} FROM ({DERIVED_SERIES_SQL}) d"
DROP_AUDIT_SQL = (f"SELECT CAST(count(*) AS BIGINT) AS n_in, CAST(count(*) FILTER (WHERE NOT ({_COMPLETE})) AS BIGINT) "
                  f"AS n_dropped, CAST(count(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS n_kept FROM ({DERIVED_SERIES_SQL}) d")
DROPPED_ROWS_SQL = (f"SELECT reading_id, machine_id, failure_event_occurred IS NULL AS missing_label, "
                    f"NOT ({_HISTORY}) AS missing_history FROM ({DERIVED_SERIES_SQL}) d WHERE NOT ({_COMPLETE})")
CALENDAR_FEATURES_SQL = ("SELECT reading_id, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, "
                         "CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week, CAST(month(timestamp) AS INTEGER) "
                         "AS month FROM sensor_readings WHERE timestamp IS NOT NULL")
FALLBACK_MEANS_SQL = (
    f"WITH valid AS ({_valid_sql()}), ff AS ({_ffill_sql()}), fb AS (SELECT reading_id, "
    + ", ".join(f"coalesce({m}, {_bfill_expr(m)}) AS {m}" for m in _M) + " FROM ff) "
    + " UNION ALL ".join(f"SELECT '{m}' AS measure, avg({m}) AS mean_after_fill, "
                         f"CAST(count(*) FILTER (WHERE {m} IS NULL) AS BIGINT) AS n_mean_filled FROM fb" for m in _M))
_RAW_COLS = ["reading_id", "timestamp", "machine_id", *_M, "failure_event_occurred"]
NULL_PROFILE_RAW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _M else "") + ") AS BIGINT) AS n_missing FROM sensor_readings" for c in _RAW_COLS)
NULL_PROFILE_AFTER_FILL_SQL = f"WITH g AS ({_gap_sql()}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_missing FROM g"
    for c in _RAW_COLS[1:])
MACHINE_TIME_ORDER_SQL = (
    "SELECT reading_id, machine_id, timestamp, "
    "CAST(row_number() OVER (ORDER BY machine_id, timestamp, reading_id) AS BIGINT) AS position, "
    f"CAST(row_number() OVER ({_W}) AS BIGINT) AS machine_row FROM sensor_readings "
    "WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL")
