"""Calendar fields of a wall-clock timestamp, with no time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23."""
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """Monday 0 through Sunday 6 (``weekday``, not ``dayofweek``)."""
    return F.weekday(ts).cast("int")


def month(ts: Column) -> Column:
    """Month 1-12."""
    return F.month(ts).cast("int")


def calendar_columns(ts: Column) -> dict[str, Column]:
    return {"hour_of_day": hour_of_day(ts), "day_of_week": day_of_week(ts), "month": month(ts)}
