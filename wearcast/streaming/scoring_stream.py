"""Continuous scoring with Structured Streaming.

Requests (or readings) arrive as Parquet files in a landing folder. Each row
is scored alone with point features, exactly as the batch jobs do, by the
model loaded once when the query starts.

Requests may be delivered again at any later time, with the same id and receipt
time. Results are therefore kept by receipt day, and each micro-batch skips the
requests that the results of its days already have. A micro-batch that runs again
after a failure replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wearcast.plans import scoring, training

RESULT_SCHEMA = ("request_id bigint, status string, errors array<string>, prediction int, probability_failure double, "
                 "received_on date, batch bigint")


def _source(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _sink(results: DataFrame, output: str, checkpoint: str, name: str) -> StreamingQuery:
    return (results.writeStream.format("parquet").outputMode("append")
            .option("path", output).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start())


def earlier_results(spark: SparkSession, output: str, days: list, batch_id: int) -> DataFrame:
    """What other micro-batches wrote for these receipt days; no other day's files are read."""
    return spark.read.schema(RESULT_SCHEMA).parquet(output).filter(F.col("received_on").isin(days) & (F.col("batch") != batch_id))


def start_request_stream(spark: SparkSession, source: str, schema: StructType, model_path: str,
                         output: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Score request files landing in ``source``; append results to ``output``.

    Runs until the files present at start are processed (``availableNow``);
    starting again with the same checkpoint resumes where it stopped.
    """
    model, spec = training.load_model(spark, model_path)
    stream = _source(spark, source, schema, files_per_batch)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("received_on", F.to_date("received_at"))
        days = [r[0] for r in batch.select("received_on").distinct().collect()]  # few, as requests arrive soon
        done = earlier_results(batch.sparkSession, output, days, batch_id)
        new = (batch.dropDuplicates(["request_id"])
               .join(done.select("received_on", "request_id"), ["received_on", "request_id"], "left_anti"))
        (scoring.score_request_rows(new, model, spec, keep=("received_on",)).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("received_on", "batch").parquet(output))

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .queryName("score_requests").trigger(availableNow=True).start())


def start_reading_stream(spark: SparkSession, source: str, schema: StructType, model_path: str,
                         output: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Score reading files landing in ``source`` one row at a time; append results to ``output``."""
    model, spec = training.load_model(spark, model_path)
    stream = _source(spark, source, schema, files_per_batch)
    results = scoring.score_reading_rows(stream, model, spec)
    return _sink(results, output, checkpoint, "score_readings")


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """Committed results of a stream's file sink (uncommitted files are ignored)."""
    return spark.read.parquet(output)
