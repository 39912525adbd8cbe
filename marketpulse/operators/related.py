"""Products that are bought together: a set-overlap join of products over their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATED_PRODUCTS = 10
BLOCK_PRODUCTS = 100


def shared_buyers(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per pair of products (product_id < other_id) with a common buyer, how many users bought both.

    ``baskets`` has one row per user_id and product_id.  The products of a
    user meet each other in blocks of about ``block_products``: a user who
    bought nearly everything is dealt over as many tasks as there are pairs of
    blocks, and nobody is left out.
    """
    sizes = baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    blocks = F.ceil(F.col("products") / block_products).cast("int")
    placed = baskets.join(sizes, "user_id").select("user_id", "product_id", blocks.alias("blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = placed.select("user_id", "product_id", F.col("block").alias("left"), every.alias("right"))
    right = placed.select("user_id", F.col("product_id").alias("other_id"), F.col("block").alias("right"), every.alias("left"))
    both = left.join(right, ["user_id", "left", "right"]).where("product_id < other_id")
    return both.groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("shared_buyers"))


def related_products(orders: DataFrame, limit: int = RELATED_PRODUCTS, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For every product its ``limit`` most similar others by Jaccard similarity of their buyers, ties by product_id.

    ``orders`` needs user_id and product_id; repeated orders change nothing.
    Products without a common buyer aren't related.
    """
    baskets = orders.select("user_id", "product_id").distinct()
    buyers = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = shared_buyers(baskets, block_products)
    pairs = pairs.join(buyers, "product_id").join(buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
    similarity = (F.col("shared_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers"))).alias("similarity")
    pairs = pairs.select("product_id", F.col("other_id").alias("related_product_id"), "shared_buyers", similarity)
    mirrored = pairs.select(F.col("related_product_id").alias("product_id"), F.col("product_id").alias("related_product_id"), "shared_buyers", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    ranked = pairs.union(mirrored).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("product_id", "rank", "related_product_id", "shared_buyers", "similarity")
