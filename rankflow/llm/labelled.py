"""Labelled rows to fit a text model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label: Column, most_rows: int) -> DataFrame:
    """``text, label`` of about ``most_rows`` labelled documents at most, chosen by a hash of their id.

    A document without text, id or label teaches nothing; a repeated label counts once.
    """
    marks = labels.select(F.col(id_column).alias("id"), label.alias("label")).where("id is not null and label is not null").distinct()
    share = -(-marks.count() // most_rows) or 1
    chosen = marks.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(share)) == 0)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    return texts.join(chosen, "id").select("text", "label")
