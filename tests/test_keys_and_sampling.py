"""Key numbering and seeded sampling are exact and independent of partitioning."""

from pyspark.sql import functions as F

from shelfspark.operators.keys import number_rows
from shelfspark.operators.sampling import bernoulli_sample


def test_numbers_follow_the_keys_at_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 50).alias("a"), F.concat(F.lit("k"), F.col("id").cast("string")).alias("b"))
    expected = {r["b"]: 101 + i for i, r in enumerate(sorted(df.collect()))}
    for rows in (df, df.repartition(7), df.coalesce(1)):
        assert {r["b"]: r["n"] for r in number_rows(rows, ["a", "b"], 100, "n").collect()} == expected
    assert number_rows(df.limit(0), ["a", "b"], 100, "n").count() == 0


def test_bernoulli_sample_laws(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("order_product_id"))
    assert bernoulli_sample(df, "s", "order_product_id", 0.0).count() == 0
    assert bernoulli_sample(df, "s", "order_product_id", 1.0).count() == 2000
    one = sorted(r[0] for r in bernoulli_sample(df, "s", "order_product_id", 0.2).collect())
    two = sorted(r[0] for r in bernoulli_sample(df.repartition(5), "s", "order_product_id", 0.2).collect())
    assert one == two and 250 < len(one) < 550
