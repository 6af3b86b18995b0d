"""Exact cuts and running totals without ranking a large table in one task."""

import datetime as dt
import random

import pytest

from wearcast.operators import ordering
from wearcast.streaming import scoring_stream

T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("times", [1, 3, 10_000])
def test_kth_row_among_equal_times(spark, monkeypatch, times):
    monkeypatch.setattr(ordering, "SELECT_TASK_ROWS", 4)
    monkeypatch.setattr(ordering, "SELECT_BUCKETS", 8)
    rng = random.Random(times)
    rows = [(T0 + dt.timedelta(seconds=rng.randrange(times)), rng.choice(["a", "ab", "b/c", "", "é"]), k % 90) for k in range(200)]
    rows += [(T0, "same", 1)] * 20
    df = spark.createDataFrame(rows, "ts timestamp_ntz, file string, line bigint")
    for k in (1, 7, 60, 110, 219, 220):
        assert ordering.kth_by_time(df, k, "ts", ["file", "line"]) == sorted(rows)[k - 1]


def test_running_totals_over_ranges(spark):
    rng = random.Random(5)
    counts = [(f"M{k}", rng.randrange(9)) for k in range(500)]
    found = ordering.prefix_offsets(spark.createDataFrame(counts, "machine string, count bigint").repartition(7), ["machine"])
    total, expected = 0, {}
    for machine, n in sorted(counts):
        expected[machine] = total
        total += n
    assert {r.machine: r._offset for r in found.collect()} == expected
    assert ordering.prefix_offsets(spark.createDataFrame([], "machine string, count bigint"), ["machine"]).count() == 0


def test_stream_reads_only_the_days_of_a_batch(spark, tmp_path):
    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    rows = [(d, "scored", [], 0, 0.5, day, d % 2) for d, day in enumerate(days)]
    spark.createDataFrame(rows, scoring_stream.RESULT_SCHEMA).write.partitionBy("received_on", "batch").parquet(str(tmp_path / "out"))
    found = scoring_stream.earlier_results(spark, str(tmp_path / "out"), days[:3], 0)
    assert [r.request_id for r in found.collect()] == [1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "received_on" in plan.split("PartitionFilters: [")[1].split("]")[0]
