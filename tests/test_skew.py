"""Hot keys: the salted dimension join spreads one huge key and NULL keys
over many tasks and gives the same rows as a plain left join."""

from pyspark.sql import functions as F

from ordertrail.operators.joins import skew_safe_left_join


def _left(spark, n=20000):
    # Made-up rows: seller "hot" holds half of them, a tenth have no seller.
    return spark.range(n).select(
        F.col("id").cast("string").alias("order_id"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 10 == 1, F.lit(None)).otherwise(F.concat(F.lit("s"), (F.col("id") % 97).cast("string"))).alias("seller_id"),
    )


def _right(spark):
    return spark.createDataFrame([("hot", "AA")] + [(f"s{i}", f"S{i % 5}") for i in range(97)], "seller_id string, seller_state string")


def test_same_rows_as_plain_join(spark):
    left, right = _left(spark), _right(spark)
    salted = skew_safe_left_join(left, right, "seller_id", F.col("order_id"), hot_buckets=16)
    plain = left.join(right, "seller_id", "left")
    assert sorted(map(tuple, salted.select("order_id", "seller_id", "seller_state").collect())) == sorted(
        map(tuple, plain.select("order_id", "seller_id", "seller_state").collect())
    )


def test_hot_key_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        left, right = _left(spark), _right(spark)

        def largest_share(df):
            sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
            return max(sizes) / sum(sizes)

        plain = largest_share(left.join(right, "seller_id", "left"))
        salted = largest_share(skew_safe_left_join(left, right, "seller_id", F.col("order_id"), hot_buckets=16))
        assert plain >= 0.5
        assert salted < 0.2
        nobody = left.withColumn("seller_id", F.when(F.col("order_id") % 2 == 0, F.col("order_id")))
        assert largest_share(nobody.join(right, "seller_id", "left")) >= 0.5
        assert largest_share(skew_safe_left_join(nobody, right, "seller_id", F.col("order_id"))) < 0.2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
