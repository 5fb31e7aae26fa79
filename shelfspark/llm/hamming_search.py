"""Exact nearest neighbours of binary codes in Hamming distance.

Each 64-bit code is cut into four segments of 16 bits, and an index holds every code
under each of its segments.  A search looks up its own segments, then all values one
bit away, two bits away and so on.  After radius r every code at a distance of up to
4 (r + 1) - 1 has been met, because such a code must agree with the query up to r
bits in some segment.  A query ends once its k-th neighbour lies within that bound,
so the result is exact.  Until then its k-th neighbour so far goes along into the next
lookup, which leaves out every code that lies farther away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.scratch import written

SEGMENTS, SEGMENT_BITS = 4, 16
CODE_BITS = SEGMENTS * SEGMENT_BITS


def sign_code(vector: Column) -> Column:
    """64 sign bits of a vector; dimensions beyond the 64th are folded onto the first ones."""
    last_fold = F.greatest(F.ceil(F.size(vector) / CODE_BITS).cast("int"), F.lit(1)) - 1
    folded = F.aggregate(
        F.sequence(F.lit(0), last_fold), F.array_repeat(F.lit(0.0), CODE_BITS),
        lambda sums, fold: F.zip_with(sums, F.slice(vector, fold * CODE_BITS + 1, F.lit(CODE_BITS)),
                                      lambda total, x: total + F.coalesce(x.cast("double"), F.lit(0.0))))
    bits = F.transform(folded, lambda total, i: F.when(total > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i))
                       .otherwise(F.lit(0).cast("long")))
    return F.when(vector.isNotNull(), F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit)))


def _segment(code: Column, at: int) -> Column:
    return F.shiftrightunsigned(code, SEGMENT_BITS * at).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int")


def _by_segment(df: DataFrame, code: str) -> DataFrame:
    parts = [F.struct(F.lit(i).alias("segment"), _segment(F.col(code), i).alias("value")) for i in range(SEGMENTS)]
    return df.withColumn("__part", F.explode(F.array(*parts))).select("*", "__part.*").drop("__part")


def _first_of_key(df: DataFrame, key: str, order: list[str], k: int) -> DataFrame:
    # Spark cuts each key to k rows before it shuffles, so a key with many rows stays cheap.
    ranked = df.withColumn("__rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("__rank") <= k).drop("__rank")


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest of ``codes`` (id, code) for each of ``queries`` (id, code), with distance and rank.

    Neighbours are ordered by distance, then id.  A query that is itself among the
    codes is its own first neighbour.  Rows without a code are neither found nor
    searched for; with fewer than k codes all are returned, with none nothing is.
    """
    # Of rows with the same code only the k smallest ids can be among anyone's k nearest.
    members = written(_first_of_key(codes.select("id", "code").where("code IS NOT NULL").distinct(), "code", ["id"], k),
                      "hamming-codes")
    index = written(_by_segment(members, "code"), "hamming-index")
    available = members.limit(k).count()
    asked = queries.select("id", "code").where("code IS NOT NULL")
    # ``worst`` is the distance of a query's k-th neighbour so far.
    open_queries = written(asked.select(F.col("code").alias("query")).distinct().withColumn("worst", F.lit(CODE_BITS)),
                           "hamming-open")
    found, finished = None, []
    masks_by_bits = codes.sparkSession.range(1 << SEGMENT_BITS).select(F.col("id").cast("int").alias("mask"))

    for radius in range(SEGMENT_BITS + 1):
        if not available or open_queries.isEmpty():
            break
        masks = masks_by_bits.where(F.bit_count("mask") == radius).agg(F.collect_list("mask").alias("masks"))
        probes = (_by_segment(open_queries, "query").crossJoin(F.broadcast(masks))  # one row: at most 12,870 masks
                  .select("query", "worst", "segment", F.explode("masks").alias("mask"), "value")
                  .select("query", "worst", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value")))
        other = F.col("query").bitwiseXOR(F.col("code"))
        apart = [F.bit_count(_segment(other, i)) for i in range(SEGMENTS)]
        # A code is taken once: at the smallest of its segment distances, in the first segment that has it.
        once = F.lit(True)
        for i in range(SEGMENTS):
            once = once & F.when(F.col("segment") > i, apart[i] > radius).otherwise(apart[i] >= radius)
        # Spark takes the probes for as few as the queries they come from and would broadcast them.
        met = (probes.join(index.hint("merge"), ["segment", "value"]).where(once & (F.bit_count(other) <= F.col("worst")))
               .select("query", F.bit_count(other).alias("distance"), "id"))
        nearest_yet = _first_of_key(met if found is None else found.unionByName(met), "query", ["distance", "id"], k)
        found = written(nearest_yet, "hamming-found")
        reach = SEGMENTS * (radius + 1) - 1
        worst = found.groupBy("query").agg(F.when(F.count("*") >= available, F.max("distance")).alias("worst"))
        open_queries = written(open_queries.select("query").join(worst, "query", "left")
                               .select("query", F.coalesce("worst", F.lit(CODE_BITS)).alias("worst"))
                               .where(F.col("worst") > reach), "hamming-open")
        finished.append(found.join(open_queries, "query", "left_anti"))
        found = found.join(open_queries, "query", "left_semi")

    if not finished:
        return asked.select(F.col("id").alias("query_id"), "id", F.lit(0).alias("distance"), F.lit(1).alias("rank")).limit(0)
    everything = finished[0]
    for part in finished[1:]:
        everything = everything.unionByName(part)
    ranked = everything.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
    return (asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(ranked, "query")
            .select("query_id", "id", "distance", "rank"))


def similar_vectors(vectors: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """The k nearest vectors, by their sign codes, of each vector whose id is divisible by ``every``."""
    codes = written(vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")), "sign-codes")
    return (nearest(codes, codes.where(F.col("id") % every == 0), k)
            .select("query_id", F.col("id").alias("vec_id"), "distance", "rank"))
