"""Prepares the documents of a corpus for language-model training.

Each stage takes the documents that the stage before it kept, as a table written to
the shared checkpoint folder, and returns its own: poor texts go, of near duplicates one
stays, documents with benchmark items go, personal identifiers are masked, and the
texts left are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import decontamination, identifiers, merge_encoding, quality, simhash
from rankflow.llm.corpus import documents, stored
from rankflow.llm.vocabulary import default_model
from rankflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are likely to get a good rating, by a model fitted on the rated ones."""
    return quality.good_enough(docs, quality.train(docs, read_table(spark, base_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, base_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal identifiers replaced by their kind."""
    return identifiers.masked(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: the piece ids of each document and the text that they decode to."""
    rows = merge_encoding.encoded_and_decoded(docs, default_model())
    return rows.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("identifiers", mask_identifiers),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
