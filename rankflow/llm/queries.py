"""The corpus operators applied to a folder of corpus tables, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import code_search, decontamination, identifiers, licenses, merge_encoding, quality, repeats, simhash, toxicity, whitening
from rankflow.llm import token_counts as unigram
from rankflow.llm.corpus import documents
from rankflow.llm.vocabulary import default_model
from rankflow.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest member."""
    return simhash.near_duplicate_groups(documents(spark, base_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and how much of them."""
    found = decontamination.contained_items(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def sentencepiece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    rows = merge_encoding.encoded_and_decoded(documents(spark, base_dir), default_model())
    return rows.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of unigram pieces of every document."""
    return unigram.token_counts(documents(spark, base_dir), default_model()).withColumnRenamed("id", "doc_id")


def quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected quality grade of every document, and whether it is likely to be a good one."""
    docs = documents(spark, base_dir)
    model = quality.train(docs, read_table(spark, base_dir, "labels"))
    return quality.graded(docs, model).select(
        F.col("id").alias("doc_id"), "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("keep")
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document.  A quarter of the ids, by checksum, is held out of training."""
    docs = documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.scored(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def personal_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal identifiers in every document."""
    found = identifiers.identifiers(documents(spark, base_dir))
    counts = [identifiers.number_of(F.col("known"), kind).cast("long").alias(f"n_{kind}") for kind in identifiers.KINDS[:4]]
    return found.select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(identifiers.listed(F.col("known")), 256).alias("base_sha256"), identifiers.listed(F.col("spans")).alias("spans"),
    )


def nearest_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth embedding, among those of all embeddings."""
    codes = code_search.sign_codes(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return code_search.nearest_codes(codes, codes.where("id % 100 = 0"), 10)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    return repeats.without_repeats(documents(spark, base_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32 leading whitened components of every usable embedding, one per row."""
    rows = read_table(spark, base_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    rows = whitening.whitened(rows.select("vec_id", whitening.in_steps(F.col("embedding")).alias("steps")), "steps")
    return rows.select("vec_id", "whitening.*").select(
        "vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", F.posexplode("components").alias("position", "c")
    ).select("vec_id", (F.col("position") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and how much of their wording stands there at best."""
    found = licenses.with_licenses(documents(spark, base_dir).select("doc_id", "text"))
    names = F.filter("licenses", lambda p: p["label"].isin(*[t.label for t in licenses.NAMES]))
    found = found.select("doc_id", "n_words", "licenses", names.alias("named"))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    # A bare name is weak evidence, a whole header or grant strong.
    scores = F.transform("licenses", lambda p: p["matched"] / (p["matched"] + 2))
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named")["start"].alias("first_word"),
        F.array_max("named")["start"].alias("last_word"), labels("named").alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )
