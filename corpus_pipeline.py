"""From raw documents to a tokenised training mix.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before kept.
Its result is written as Parquet and read again, so a lost executor repeats one stage at
most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import byte_bpe, jobs, line_dedup, mixing, near_dups, quality
from wearcast.session import materialize
from wearcast.sources.readings import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has go, and with them documents that held nothing else."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.filter("cut_lines = 0 or trim(text) <> ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    return near_dups.keep_first_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that the corpus mix takes, shard by shard."""
    return mixing.mixed_texts(docs, mixing.mix_documents(docs, jobs.CORPUS_MIX))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each piece, and whether decoding them gives its text again."""
    encoded = byte_bpe.encode_and_check(docs, jobs.tokenizer_model())
    return encoded.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", "exact")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
