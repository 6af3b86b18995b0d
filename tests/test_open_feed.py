"""CSV folders: large files in splits, very wide lines, and feeds with columns of their own."""

import datetime as dt
import random

import pytest

from wearcast.plans import jobs, training
from wearcast.session import work_path
from wearcast.sources.csv_exports import parse_exports, read_csv_folder
from wearcast.spec import FeatureSpec

HEADER = "timestamp,machine_id,sensor_1,sensor_2,sensor_3,pressure_setting,temperature_setting,failure_event_occurred"


def test_a_large_file_is_read_in_splits(spark, tmp_path):
    # made-up export files: one of many splits, with empty lines and other line ends, and a small one
    rows = [f"2024-01-02 03:04:05,M{k},{k},{k % 7},1,2,3,{k % 2}" if k % 50 else "" for k in range(3000)]
    files = {"big.csv": "\r\n".join([HEADER, *rows]), "small.csv": "machine_id,sensor_1\nm,4\n", "empty.csv": ""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    expected = parse_exports(spark.createDataFrame(list(files.items()), "file_name string, content string"), "file_name")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        found = read_csv_folder(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and expected.count() == 2941
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_with_thousands_of_quoted_fields(spark):
    # made-up export file
    more, line = ",".join(f"extra_{k}" for k in range(20_000)), ",".join(['"a,""b"""'] * 20_000)
    text = f'{more},{HEADER}\n{line},2024-01-02 03:04:05,"{"x" * 100_000}",1,2,3,4,"5",1'
    row = parse_exports(spark.createDataFrame([(1, text)], "export_id bigint, content string")).first()
    assert (row.machine_id, row.temperature_setting, row.failure_event_occurred) == ("x" * 100_000, 5.0, 1)


def feed(folder, n=400):
    """Made-up feed: a measure is absent, the columns stand in another order in each file, and some are new."""
    rng = random.Random(1)
    columns = ["reading_id", "when", "machine_id", "sensor_1", "flow.rate", "shift", "failure_event_occurred", "note", "Month"]
    for part in range(2):
        order = sorted(columns, key=lambda _: rng.random()) if part else columns
        lines = [",".join(order)]
        for k in range(part, n, 2):
            at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=k)
            row = {"reading_id": k, "when": f"{at:%d/%m/%Y %H:%M:%S}", "machine_id": f"M{k % 3}", "sensor_1": rng.choice(["", k / 4]),
                   "flow.rate": rng.choice(["NA", "1e1", 7]), "shift": '"early, late"' if k % 2 else "night", "failure_event_occurred": int(k % 5 == 0),
                   "note": "" if k else 'x"y', "Month": "May"}
            lines.append(",".join(str(row[c]) for c in order))
        (folder / f"part-{part}.csv").write_text("\n".join(lines))
    return str(folder)


SPEC = FeatureSpec(ts="when", forest={"numTrees": 3, "maxDepth": 4, "seed": 1})


def test_a_model_of_a_feed_keeps_its_feature_list(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "READINGS_SPEC", SPEC)
    folder, path = feed(tmp_path), work_path(spark, "feed-model")
    result = jobs.train_open_feed(spark, folder, "dd/MM/yyyy HH:mm:ss", path).first()
    # per machine the first five rows lack history; 2 numbers, 3 calendar fields, 7 history features, 3 machines, 2 shifts, no note, 1 month
    assert (result.n_train + result.n_test, result.n_features) == (385, 2 + 3 + 7 + 3 + 2 + 0 + 1)
    table, spec = jobs.open_feed_feature_table(spark, folder, "dd/MM/yyyy HH:mm:ss")
    model, loaded = training.load_model(spark, path)
    assert loaded == spec.with_(forest=SPEC.forest)
    assert training.score(model, table).filter("probability_failure between 0 and 1").count() == 385
    assert {r.feature for r in training.feature_importance(model, loaded).collect()} == set(loaded.feature_columns())
