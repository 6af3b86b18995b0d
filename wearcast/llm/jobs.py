"""Named jobs over a folder of Parquet tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import (byte_bpe, html_text, lexical_search, line_dedup, masked_lm, mixing, multi_index, near_dups, quality, repeats,
                          voronoi_join)
from wearcast.sources.readings import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_model(folder: str | None = None) -> bytes:
    """The model of the multilingual byte vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return byte_bpe.model_bytes(byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_model())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return html_text.page_texts(read_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn good from bad writing on the labelled documents and score all documents."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return voronoi_join.exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty best matches of every twentieth vector among all others."""
    return multi_index.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


#: The corpus mix: sources weigh 5, 2 and 1 in turn and give one and a half times all words.
CORPUS_MIX = mixing.MixPlan(mixing.cycle_weights(5, 2, 1), share=1.5, repeats=2.0)


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the corpus mix takes from each document."""
    return mixing.word_totals(mixing.mix_documents(read_table(spark, folder, "documents"), CORPUS_MIX))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share four fifths of their word pairs."""
    return near_dups.find_near_duplicates(read_table(spark, folder, "documents"), near_dups.Similarity(words=2, percent=80))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each without the passages that an earlier one has."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Learn how the documents read and score each of them."""
    docs = read_table(spark, folder, "documents")
    return masked_lm.score_documents(docs, masked_lm.fit_masked_model(docs))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def documents_without_common_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each without the passages of 200 bytes that also start anywhere else."""
    return repeats.removal_digests(read_table(spark, folder, "documents"), least=200)
