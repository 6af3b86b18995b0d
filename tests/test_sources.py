"""CSV exports and JSON scoring requests."""

import datetime as dt

from wearcast.plans import scoring
from wearcast.sources.csv_exports import parse_exports, read_csv_folder

HEADER = "timestamp,machine_id,sensor_1,sensor_2,sensor_3,pressure_setting,temperature_setting,failure_event_occurred"
SHUFFLED = "sensor_3,firmware,failure_event_occurred,sensor_1,machine_id,timestamp,temperature_setting,sensor_2,pressure_setting"


def test_csv_binds_by_name_and_reads_missing_tokens(spark):
    # made-up export files for the test
    f1 = "\n".join([HEADER, "2024-01-02 03:04:05,M1,1.5,NA,,NaN,160,0", "2024-01-02T03:04:06.123456,\"M 2\",2e1,1,2,3,4,1"])
    f2 = "\r\n".join([SHUFFLED, "7.25,fw-1,1,-nan,m1 ,2024-01-03 00:00:00,161,#N/A,5", ""])
    df = spark.createDataFrame([(1, f1), (2, f2)], "export_id bigint, content string")
    rows = {(r.export_id, r.line_no): r for r in parse_exports(df).collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1)]
    a = rows[(1, 1)]
    assert (a.timestamp, a.machine_id, a.sensor_1, a.sensor_2, a.sensor_3, a.pressure_setting) == (
        dt.datetime(2024, 1, 2, 3, 4, 5), "M1", 1.5, None, None, None)
    b = rows[(1, 2)]
    assert b.timestamp == dt.datetime(2024, 1, 2, 3, 4, 6, 123456) and b.machine_id == "M 2" and b.sensor_1 == 20.0
    c = rows[(2, 1)]
    assert (c.machine_id, c.sensor_1, c.sensor_2, c.sensor_3, c.pressure_setting, c.failure_event_occurred) == (
        "m1 ", None, None, 7.25, 5.0, 1)


BASE = ('{"timestamp": "2023-01-01T23:30:00+02:00", "machine_id": "M1", "sensor_1": 42.5, "sensor_2": 30, '
        '"sensor_3": 7.25, "pressure_setting": 4, "temperature_setting": 160}')


def test_csv_with_many_columns_and_quotes(spark):
    # made-up export file: 100 columns before the usual ones, and quoted fields
    more = ",".join(f"extra_{k}" for k in range(100))
    line = ",".join(['"a,""b"""'] * 100)
    text = f'{more},{HEADER}\n{line},2024-01-02 03:04:05,"M ""1"", a",1,2,3,4,5,1'
    row = parse_exports(spark.createDataFrame([(1, text)], "export_id bigint, content string")).first()
    assert (row.machine_id, row.sensor_3, row.temperature_setting, row.failure_event_occurred) == ('M "1", a', 3.0, 5.0, 1)


def test_csv_folder_reads_as_the_table_does(spark, tmp_path):
    # made-up export files for the test
    files = {"a b+c%20.csv": f"{HEADER}\n2024-01-02 03:04:05,M1,1.5,NA,,NaN,160,0\n", "site/line 1/x.csv": f"{SHUFFLED}\r\n7.25,fw,1,2,m1,2024-01-03 00:00:00,161,3,5"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    table = spark.createDataFrame(list(files.items()), "file_name string, content string")
    expected = parse_exports(table, "file_name").orderBy("file_name").collect()
    assert len(expected) == 2 and read_csv_folder(spark, str(tmp_path)).orderBy("file_name").collect() == expected
