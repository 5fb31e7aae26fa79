"""Seeded, repeatable random choices that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.columns import seeded_uniform


def bernoulli_sample(df: DataFrame, seed: str, key: str, p: float = 0.2) -> DataFrame:
    """Keep each row independently with probability ``p``, drawn from its own key.

    u is the first 8 hex digits of md5(seed + '|' + key) over 2^32; a row is
    kept when u < p, so the same seed gives the same rows at any partitioning.
    """
    return df.filter(seeded_uniform(seed, key) < F.lit(p))


def draw_values(df: DataFrame, column: str, seed: str, salt: str, k: int) -> Column:
    """k distinct values of ``column`` chosen at random once, as an array scalar.

    The values are ordered by their seeded draw and the first k taken (a
    top-k, bounded by k); the result is one array value that each task reads.
    """
    distinct = df.select(column).filter(F.col(column).isNotNull()).distinct()
    u = seeded_uniform(seed, F.lit(salt), column)
    top = distinct.orderBy(u, F.col(column)).limit(k)
    return top.select(F.array_sort(F.collect_list(column))).scalar()


def bernoulli_sample_sql(seed: str, p: float = 0.2) -> str:
    """Reference SQL (DuckDB) of ``bernoulli_sample`` over the order lines."""
    return (f"SELECT * FROM wh_order_product WHERE "
            f"('0x' || substr(md5('{seed}|' || CAST(order_product_id AS VARCHAR)), 1, 8))::BIGINT "
            f"/ 4294967296.0 < {p}")
