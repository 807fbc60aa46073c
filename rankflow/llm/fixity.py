"""Compares replicas of archive files through hash trees.

The records of a file are hashed and laid into ranges of offsets.  A range's hash
covers its records in order; a node covers ``FAN_OUT`` ranges below it, up to one root
for each file.  Only files whose roots differ are looked into, and there only the
branches that differ, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import stored

RANGE_BYTES = 1 << 16
FAN_OUT = 64
LEVELS = 3  # below the root


def record_hashes(records: DataFrame, file_column: str = "file", offset_column: str = "offset", content_column: str = "content") -> DataFrame:
    """``file, offset, copies, size, digest``: one row for each place in a file.

    Records without file or offset have no place and are left out.  A null content has
    size -1 and differs from an empty one.  Of records repeated at one place, the number,
    the largest size, both ends of their digests and a sum over all digests count.
    """
    content = F.col(content_column).cast("binary")
    hashed = records.select(
        F.col(file_column).cast("string").alias("file"), F.col(offset_column).cast("long").alias("offset"),
        F.coalesce(F.octet_length(content), F.lit(-1)).alias("size"), F.coalesce(F.sha2(content, 256), F.lit("")).alias("digest"),
    )
    low, high = F.min("digest"), F.max("digest")
    total = F.sum(F.xxhash64("digest").cast("decimal(28,0)")).cast("string")  # the same in any order
    return hashed.where("file is not null and offset is not null").groupBy("file", "offset").agg(
        F.count("*").alias("copies"), F.max("size").alias("size"), F.when(low == high, high).otherwise(F.concat_ws("-", low, high, total)).alias("digest")
    )


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """One node for each ``width`` neighbours in ``place``, hashed in order."""
    above = F.floor(F.col("place") / width).cast("long").alias("place")
    own = F.sort_array(F.collect_list(F.struct("place", "digest")))
    return nodes.groupBy("file", above).agg(F.sha2(F.to_json(own), 256).alias("digest"))


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """``file, place, digest`` for each level, from ranges of offsets up to one root for each file.

    Every level is written once, so the audit's way down reads nodes and hashes none again.
    """
    leaves = hashes.select("file", F.col("offset").alias("place"), F.concat_ws(":", "copies", "size", "digest").alias("digest"))
    levels = [stored(_parents(leaves, RANGE_BYTES), "hash-tree")]
    for width in (*[FAN_OUT] * LEVELS, 1 << 62):
        levels.append(stored(_parents(levels[-1], width), "hash-tree"))
    return levels


def _differ(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``file, place`` of the nodes that are not the same on both sides, missing ones included."""
    nodes = ours.union(theirs).groupBy("file", "place").agg(F.min("digest").alias("a"), F.max("digest").alias("b"), F.count("*").alias("n"))
    return nodes.where("a <> b or n <> 2").select("file", "place")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``file, offset, size, digest, replica_size, replica_digest, state`` of every place where two replicas differ.

    Both frames come from ``record_hashes``.  ``state`` is ``changed``, ``missing`` (from the
    second replica) or ``added``.  Equal replicas and empty tables give no rows.
    """
    ours, theirs = (stored(side, "record-hashes") for side in (ours, theirs))
    *levels, roots = zip(hash_tree(ours), hash_tree(theirs), strict=True)
    suspects, width = stored(_differ(*roots), "suspects"), 1 << 62

    def within(side: DataFrame) -> DataFrame:
        above = F.floor(F.col("place") / width).cast("long")
        return side.withColumn("above", above).join(suspects.withColumnRenamed("place", "above"), ["file", "above"], "left_semi").drop("above")

    for level in reversed(levels):
        suspects, width = stored(_differ(*map(within, level)), "suspects"), FAN_OUT
    width = RANGE_BYTES
    own, other = (within(side.withColumn("place", F.col("offset"))) for side in (ours, theirs))
    other = other.select("file", "offset", *(F.col(c).alias(f"replica_{c}") for c in ("copies", "size", "digest")))
    state = F.when(F.col("replica_copies").isNull(), "missing").when(F.col("copies").isNull(), "added").otherwise("changed")
    same = (F.col("copies") == F.col("replica_copies")) & (F.col("size") == F.col("replica_size")) & (F.col("digest") == F.col("replica_digest"))
    differing = own.join(other, ["file", "offset"], "full").where(~F.coalesce(same, F.lit(False)))
    return differing.select("file", "offset", "size", "digest", "replica_size", "replica_digest", state.alias("state"))
