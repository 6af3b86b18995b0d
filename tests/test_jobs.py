"""The named jobs over a folder of tables: their results against plain SQL and plain Python."""

import duckdb
import pytest

from tests.helpers import frame_equal
from wearcast.plans import features, jobs, splits
from wearcast.spec import CSV_SPEC, READINGS_SPEC

SQL = {
    "dropped_row_list": (features.DROPPED_ROWS_SQL, ["reading_id"]),
    "null_profile_raw": (features.NULL_PROFILE_RAW_SQL, ["column_name"]),
    "null_profile_after_fill": (features.NULL_PROFILE_AFTER_FILL_SQL, ["column_name"]),
    "machine_time_order": (features.MACHINE_TIME_ORDER_SQL, ["reading_id"]),
    "split_summary": (splits.SPLIT_SUMMARY_FROM_READINGS_SQL, ["method", "split"]),
    "unseen_machine_test_rows": (splits.UNSEEN_MACHINE_TEST_ROWS_FROM_READINGS_SQL, ["method"]),
}


@pytest.fixture(scope="module")
def con(sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_readings AS SELECT * FROM '{sf0001}/sensor_readings.parquet'")
    return con


@pytest.mark.parametrize("name", SQL)
def test_job_equals_sql(spark, sf0001, con, name):
    sql, keys = SQL[name]
    frame_equal(getattr(jobs, name)(spark, sf0001).toPandas(), con.execute(sql).df(), keys)


@pytest.mark.parametrize("name", ["label_prevalence", "split_summary", "unseen_machine_test_rows"])
def test_split_reports_store_no_model_inputs(spark, sf0001, name):
    stored = spark.read.parquet(*getattr(jobs, name)(spark, sf0001).inputFiles())
    assert stored.columns == ["reading_id", "timestamp", "machine_id", "failure_event_occurred"]
    assert stored.exceptAll(jobs.build_feature_table(spark, sf0001).select(stored.columns)).count() == 0


def test_column_roles(spark, sf0001):
    rows = jobs.column_roles(spark, sf0001).orderBy("position").collect()
    assert [r.column_name for r in rows] == READINGS_SPEC.feature_columns() and [r.position for r in rows] == list(range(1, 45))
    assert {r.column_name for r in rows if r.role == "categorical"} == {"machine_id"} and {r.role for r in rows} == {"categorical", "numeric"}


def test_feature_table_from_csv_equals_sql(spark, sf0001):
    readings = jobs.csv_readings(spark, sf0001).toPandas().sort_values(["export_id", "line_no"]).reset_index(drop=True)
    readings.insert(0, "reading_id", readings.index)
    con = duckdb.connect()
    con.register("sensor_readings", readings)
    names = readings[["reading_id", "export_id", "line_no"]]
    expected = names.merge(con.execute(features.FEATURE_TABLE_SQL).df(), on="reading_id").drop(columns="reading_id")
    found = jobs.feature_table_from_csv(spark, sf0001).toPandas()
    frame_equal(found, expected[found.columns], ["export_id", "line_no"])


def measured(rows):
    """Metrics of (label, probability, prediction) rows, each by its definition."""
    tp, fp, fn = (sum(1 for y, _, guess in rows if (y, guess) == case) for case in ((1, 1), (0, 1), (1, 0)))
    ones, zeros = [p for y, p, _ in rows if y], [p for y, p, _ in rows if not y]
    auc = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
    precision, recall = tp / (tp + fp) if tp + fp else 0.0, tp / (tp + fn)
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return pytest.approx([len(rows), len(ones) / len(rows), 1 - (fp + fn) / len(rows), precision, recall, f1, auc])


METRICS = ["n_test", "prevalence", "accuracy", "precision", "recall", "f1", "roc_auc"]


def test_a_model_is_trained_without_scoring_the_test_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "READINGS_SPEC", READINGS_SPEC.with_(forest={"numTrees": 2, "maxDepth": 3, "seed": 7}))
    monkeypatch.setattr(jobs.training, "score", lambda *args: pytest.fail("scored rows that nobody asked for"))
    assert len(jobs.trained_model(spark, sf0001)[0].stages[-1].trees) == 2


def test_training_jobs_report_what_their_models_score(spark, sf0001, monkeypatch):
    small = {"numTrees": 3, "maxDepth": 4, "seed": 42}  # the jobs themselves grow 100 deep trees
    monkeypatch.setattr(jobs, "READINGS_SPEC", READINGS_SPEC.with_(forest=small))
    monkeypatch.setattr(jobs, "CSV_SPEC", CSV_SPEC.with_(forest=small))
    result = jobs.train_and_evaluate(spark, sf0001).first()
    held_out = [(r.failure_event_occurred, r.probability_failure, r.prediction) for r in jobs.holdout_predictions(spark, sf0001).collect()]
    assert [result[m] for m in METRICS] == measured(held_out)
    assert result.n_train == jobs.chronological_split(spark, sf0001).filter("split = 'train'").count()

    report = {r.row_label: r for r in jobs.holdout_classification_report(spark, sf0001).collect()}
    assert (report["1"].precision, report["1"].recall, report["1"].support) == (
        pytest.approx(result.precision), pytest.approx(result.recall), sum(y for y, *_ in held_out))
    skew = {r["mode"]: r for r in jobs.serving_skew_evaluation(spark, sf0001).collect()}
    assert [skew["history"][m] for m in METRICS] == measured(held_out) and skew["point"].n_test == len(held_out)

    positional = jobs.train_positional_split(spark, sf0001).first()
    unseen = jobs.unseen_machine_test_rows(spark, sf0001).filter("method = 'positional'").first()
    assert (positional.n_test, positional.n_test_unseen) == (unseen.n_test, unseen.n_test_unseen)
    from_csv = jobs.train_from_csv_files(spark, sf0001).first()
    assert from_csv.n_train + from_csv.n_test == jobs.feature_table_from_csv(spark, sf0001).count() and 0 <= from_csv.roc_auc <= 1
