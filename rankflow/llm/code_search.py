"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code of 64 bits is indexed under each of its four segments.  If two codes differ
in at most ``4 * (r + 1) - 1`` bits, some segment of theirs differs in at most r.  So
after looking up every segment value within radius r of the query's, all codes within
that distance have been seen.  The radius grows, for the queries that need it only,
until k codes have been found within the covered distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.corpus import stored

SEGMENTS, SEGMENT_BITS = 4, 16


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, code``: bit i is set if component i of the vector is positive.

    Rows without id or vector are left out: they can neither ask nor be found.  A vector of
    more than 64 components does not fit a code and ends the job.
    """
    fitting = F.when(F.size(vector_column) <= 64, F.col(vector_column)).otherwise(F.raise_error(F.lit("A vector has more than 64 components")))
    bits = F.transform(fitting, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
    return rows.select(F.col(id_column).cast("long").alias("id"), code.alias("code"))


def _segment(code: Column, number: int) -> Column:
    return F.shiftrightunsigned(code, SEGMENT_BITS * number).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int")


def _flips(radius: int) -> Column:
    """All ways to change ``radius`` bits of a segment, as one constant that Spark need not work out for each row."""
    values = [str(x) for x in range(1 << SEGMENT_BITS) if x.bit_count() == radius]
    return F.split(F.lit(",".join(values)), ",").cast("array<int>")


def _by_segment(codes: DataFrame) -> DataFrame:
    places = F.array(*[F.struct(F.lit(i).alias("segment"), _segment(F.col("code"), i).alias("value")) for i in range(SEGMENTS)])
    return codes.select("*", F.explode(places).alias("at")).select("*", "at.segment", "at.value").drop("at")


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, place, id, distance``: the k codes nearest to each row of ``queries``, ties by id.

    Both frames hold ``id, code``.  A query finds itself if it is among the codes, and all
    codes if there are fewer than k.  Of equal codes at most k, the smallest ids, can
    matter to any query, so only these are indexed.  Equal queries are answered once.
    """
    same = Window.partitionBy("code").orderBy("id")
    kept = stored(codes.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k).drop("copy"), "codes")
    distinct = kept.groupBy("code").agg(F.min("id").alias("first"))
    index = stored(_by_segment(distinct), "code-index")
    enough = min(k, kept.count())
    asked = queries.select(F.col("code").alias("query")).distinct()
    copies = kept.groupBy("code").agg(F.count("*").alias("copies"))
    waiting, near, done = stored(asked, "queries"), None, []
    for radius in range(SEGMENT_BITS + 1):
        if not enough or waiting.isEmpty():
            break
        flips = _flips(radius)
        probes = _by_segment(waiting.select("query", F.col("query").alias("code"))).drop("code")
        probes = probes.select("query", "segment", F.explode(flips).alias("flip"), "value")
        probes = probes.select("query", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        # Spark sizes the probes by the queries before they are multiplied, and would broadcast them.
        seen = probes.join(index.hint("merge"), ["segment", "value"]).select("query", "code", "first", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"))
        seen = seen if near is None else seen.unionByName(near.join(waiting, "query", "left_semi"))
        # The k nearest distinct codes always hold the k nearest ids.
        order = Window.partitionBy("query").orderBy("distance", "first")
        near = stored(seen.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place"), "near-codes")
        covered = SEGMENTS * (radius + 1) - 1
        full = near.where(F.col("distance") <= covered).join(copies, "code").groupBy("query").agg(F.sum("copies").alias("n")).where(F.col("n") >= enough)
        full = stored(full.select("query"), "answered")
        done.append(near.join(full, "query", "left_semi"))
        waiting = stored(waiting.join(full, "query", "left_anti"), "queries")
    if not done:
        return queries.limit(0).select(F.col("id").alias("query_id"), F.lit(0).alias("place"), "id", F.lit(0).alias("distance"))
    answers = done[0]
    for more in done[1:]:
        answers = answers.unionByName(more)
    answers = _nearest(answers.join(kept, "code").select("query", "id", "distance"), k)
    asking = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    return asking.join(answers, "query").select("query_id", "place", "id", "distance")
