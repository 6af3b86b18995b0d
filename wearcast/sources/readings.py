"""The typed readings feed: loading, cleaning and the raw null profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wearcast.spec import FeatureSpec


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that fills and aggregates treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def valid_readings(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Readings that can be placed in a machine's series.

    Rows without a machine or a timestamp are dropped; NaN measures become
    NULL. Machine ids are kept exactly as sent (case and spaces matter).
    """
    out = df.filter(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull())
    return out.withColumns({m: nan_to_null(F.col(m).cast("double")) for m in spec.filled})


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column: NULL, or NaN in a floating-point column.

    One pass over the table; the single result row is unpivoted into
    ``(column_name, n_missing)``.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in columns:
        miss = F.col(c).isNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], columns, "column_name", "n_missing").select(
        "column_name", F.col("n_missing").cast("bigint").alias("n_missing")
    )
