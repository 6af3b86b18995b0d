"""Train/test splits of the feature table and their summaries.

Two splits exist. The *chronological* split (the stated intent) trains on the
earliest floor(0.8 n) rows in (timestamp, row id) order. The *positional*
split reproduces what the original training run effectively did: the same cut
taken in (machine, timestamp, row id) order, so the test side holds the last
machines in string order. Both cuts are found exactly by bucketed counting,
never by ranking the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.operators.ordering import cut_by_key_then_time, cut_by_time
from wearcast.plans.features import FEATURE_TABLE_SQL
from wearcast.spec import FeatureSpec

CHRONOLOGICAL = "chronological"
POSITIONAL = "positional"


def with_split(features: DataFrame, spec: FeatureSpec, method: str = CHRONOLOGICAL) -> DataFrame:
    """``features`` plus ``split`` ('train' or 'test')."""
    if method == CHRONOLOGICAL:
        cond = cut_by_time(features, spec.train_fraction, spec.ts, list(spec.row_id))
    elif method == POSITIONAL:
        cond = cut_by_key_then_time(features, spec.train_fraction, spec.key, spec.ts, list(spec.row_id))
    else:
        raise ValueError(f"unknown split method {method!r}")
    split = F.lit("test") if cond is None else F.when(cond, F.lit("train")).otherwise(F.lit("test"))
    return features.withColumn("split", split)


def split_summary(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Size, positives and real time range of each side of both splits."""
    parts = []
    for method in (CHRONOLOGICAL, POSITIONAL):
        s = with_split(features, spec, method)
        parts.append(
            s.groupBy("split").agg(
                F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                F.count_if(F.col(spec.label) == 1).cast("bigint").alias("n_positive"),
                F.min(spec.ts).alias("ts_min"),
                F.max(spec.ts).alias("ts_max"),
            ).select(F.lit(method).alias("method"), "*")
        )
    return parts[0].unionByName(parts[1])


def monthly_drift(split: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows, mean and population deviation of each measure per calendar month, for train and test rows apart."""
    aggs = []
    for side in ("train", "test"):
        on_side = F.col("split") == side
        aggs.append(F.count_if(on_side).alias(f"n_{side}"))
        for m in spec.measures:
            value = F.when(on_side, F.col(m))
            aggs += [F.avg(value).alias(f"mean_{side}__{m}"), F.stddev_pop(value).alias(f"std_{side}__{m}")]
    wide = split.groupBy(F.trunc(F.to_date(spec.ts), "month").alias("month")).agg(*aggs)

    def row(m: str) -> Column:
        sides = [(F.col(f"n_{s}").alias(f"n_{s}"), F.col(f"mean_{s}__{m}").alias(f"mean_{s}"), F.col(f"std_{s}__{m}").alias(f"std_{s}"))
                 for s in ("train", "test")]
        return F.struct(F.lit(m).alias("measure"), *sides[0], *sides[1])

    return wide.select("month", F.inline(F.array(*map(row, spec.measures))))


def unseen_machine_rows(split: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Test rows, and test rows whose machine has no training row: (n_test, n_test_unseen)."""
    per_machine = split.groupBy(spec.key).agg(
        F.count_if(F.col("split") == "train").alias("_train"),
        F.count_if(F.col("split") == "test").alias("_test"),
    )
    return per_machine.agg(
        F.coalesce(F.sum("_test"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("_train") == 0, F.col("_test"))), F.lit(0)).cast("bigint").alias("n_test_unseen"),
    )


def unseen_machine_test_rows(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    parts = [
        unseen_machine_rows(with_split(features, spec, m), spec).select(F.lit(m).alias("method"), "*")
        for m in (CHRONOLOGICAL, POSITIONAL)
    ]
    return parts[0].unionByName(parts[1])


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Balanced weights n_train / (k * n_class) over the label values present."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.agg(F.sum("n_rows").alias("_total"), F.count(F.lit(1)).alias("_k"))
    # a global aggregate has exactly one row
    out = counts.crossJoin(F.broadcast(totals))
    return out.select(
        F.col(label).cast("int").alias(label),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("_total") / (F.col("_k") * F.col("n_rows"))).cast("double").alias("weight"),
    )


def label_prevalence(test: DataFrame, label: str) -> DataFrame:
    """Share of positive rows among test rows (NULL when there are none)."""
    return test.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("n_positive"),
    ).withColumn("prevalence", F.try_divide(F.col("n_positive").cast("double"), F.col("n_test")))


# ---------------------------------------------------------------------------
# Plain SQL (DuckDB) stating the result, over the feature table, registered as ``features``.
# ---------------------------------------------------------------------------
_CHRONO_RANK = "row_number() OVER (ORDER BY timestamp, reading_id)"
_POS_RANK = "row_number() OVER (ORDER BY machine_id, timestamp, reading_id)"
_SPLIT = "CASE WHEN {rank} <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END"
CHRONOLOGICAL_SPLIT_SQL = (f"SELECT reading_id, timestamp, {_SPLIT.format(rank=_CHRONO_RANK)} AS split "
                           "FROM features")
POSITIONAL_SPLIT_SQL = (f"SELECT reading_id, machine_id, {_SPLIT.format(rank=_POS_RANK)} AS split "
                        "FROM features")
_BOTH = (f"SELECT 'chronological' AS method, *, {_SPLIT.format(rank=_CHRONO_RANK)} AS split FROM features "
         f"UNION ALL SELECT 'positional' AS method, *, {_SPLIT.format(rank=_POS_RANK)} AS split FROM features")
SPLIT_SUMMARY_SQL = ("SELECT method, split, CAST(count(*) AS BIGINT) AS n_rows, "
                     "CAST(count(*) FILTER (WHERE failure_event_occurred = 1) AS BIGINT) AS n_positive, "
                     f"min(timestamp) AS ts_min, max(timestamp) AS ts_max FROM ({_BOTH}) s GROUP BY method, split")
UNSEEN_MACHINE_TEST_ROWS_SQL = (
    f"WITH s AS ({_BOTH}), tr AS (SELECT DISTINCT method, machine_id FROM s WHERE split = 'train') "
    "SELECT m.method, CAST(count(s.reading_id) AS BIGINT) AS n_test, "
    "CAST(count(s.reading_id) FILTER (WHERE tr.machine_id IS NULL) AS BIGINT) AS n_test_unseen "
    "FROM (VALUES ('chronological'), ('positional')) m(method) "
    "LEFT JOIN s ON s.method = m.method AND s.split = 'test' "
    "LEFT JOIN tr ON tr.method = s.method AND tr.machine_id = s.machine_id GROUP BY m.method")
_TRAIN = f"SELECT * FROM (SELECT *, {_SPLIT.format(rank=_CHRONO_RANK)} AS split FROM features) s"
CLASS_WEIGHTS_SQL = (
    f"WITH t AS ({_TRAIN} WHERE split = 'train'), c AS (SELECT failure_event_occurred, count(*) AS n_rows "
    "FROM t GROUP BY 1) SELECT CAST(failure_event_occurred AS INTEGER) AS failure_event_occurred, "
    "CAST(n_rows AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM t) AS DOUBLE) / "
    "((SELECT count(*) FROM c) * n_rows) AS weight FROM c")
LABEL_PREVALENCE_SQL = (
    f"WITH t AS ({_TRAIN} WHERE split = 'test') SELECT CAST(count(*) AS BIGINT) AS n_test, "
    "CAST(count(*) FILTER (WHERE failure_event_occurred = 1) AS BIGINT) AS n_positive, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE failure_event_occurred = 1) / count(*) END "
    "AS prevalence FROM t")


def _over_features(sql: str) -> str:
    head = f"WITH features AS ({FEATURE_TABLE_SQL})"
    return f"{head}, {sql[5:]}" if sql.startswith("WITH ") else f"{head} {sql}"


# the same queries over the raw readings table
CHRONOLOGICAL_SPLIT_FROM_READINGS_SQL = _over_features(CHRONOLOGICAL_SPLIT_SQL)
POSITIONAL_SPLIT_FROM_READINGS_SQL = _over_features(POSITIONAL_SPLIT_SQL)
SPLIT_SUMMARY_FROM_READINGS_SQL = _over_features(SPLIT_SUMMARY_SQL)
UNSEEN_MACHINE_TEST_ROWS_FROM_READINGS_SQL = _over_features(UNSEEN_MACHINE_TEST_ROWS_SQL)
CLASS_WEIGHTS_FROM_READINGS_SQL = _over_features(CLASS_WEIGHTS_SQL)
LABEL_PREVALENCE_FROM_READINGS_SQL = _over_features(LABEL_PREVALENCE_SQL)
