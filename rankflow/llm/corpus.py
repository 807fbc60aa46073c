"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.sources.tables import read_table, work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``: one row per document."""
    return read_table(spark, base_dir, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Costly per-row work is then done once, a lost executor costs only a reread, and the
    shuffle files behind the table are freed at once.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> Column:
    """A 64-bit key of a document row; rows with equal id and text share it.

    Ids may be null or repeated, so results that are computed apart from the
    texts are matched by this key.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], text_column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, to bound a task's memory."""
    for batch in batches:
        first = size = 0
        lengths = pc.binary_length(batch.column(text_column)).to_pylist()
        for row, length in enumerate(lengths):
            if row > first and size + (length or 0) > most_bytes:
                yield batch.slice(first, row - first)
                first, size = row, 0
            size += length or 0
        if len(lengths) > first:
            yield batch.slice(first)
