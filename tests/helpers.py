import datetime as dt

import pandas as pd

SCHEMA = ("reading_id bigint, timestamp timestamp_ntz, machine_id string, sensor_1 double, sensor_2 double, "
          "sensor_3 double, pressure_setting double, temperature_setting double, failure_event_occurred int")

T0 = dt.datetime(2024, 1, 1)


def readings(spark, rows):
    """rows: (reading_id, minute, machine, sensor_1 value, label); other measures constant."""
    data = [(rid, T0 + dt.timedelta(minutes=m), mid, v, 1.0, 2.0, 3.0, 4.0, lab) for rid, m, mid, v, lab in rows]
    return spark.createDataFrame(data, SCHEMA)


def frame_equal(a: pd.DataFrame, b: pd.DataFrame, keys, tol=1e-6):
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            diff = (x.astype(float) - y.astype(float)).abs()
            ok = (diff <= tol * (1 + y.astype(float).abs())) | (x.isna() & y.isna())
        else:
            ok = (x.astype(str) == y.astype(str)) | (x.isna() & y.isna())
        assert ok.all(), f"column {c}: {int((~ok).sum())} differences"
