"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one customer that are paired with each other in one go.
BLOCK = 500


def product_affinity(orders: DataFrame, min_customers: int = 5, excluded=("cancelled",), block: int = BLOCK) -> DataFrame:
    """Pairs of products with at least ``min_customers`` common buyers, with counts and lift.

    A customer with n products adds n²/2 pairs, and none is left out. The products of a large buyer are dealt into
    blocks, and each pair of blocks meets under a key of its own, so that the pairs spread over tasks. Products with
    too few buyers are dropped first, as they can be in no pair.
    """
    status = F.col("order_status")
    bought = (orders.where((status.isNull() | ~status.isin(*excluded)) & F.col("customer_id").isNotNull()
                           & F.col("product_id").isNotNull())
              .select("customer_id", F.col("product_id").cast("bigint").alias("product")).distinct())
    products = bought.groupBy("product").agg(F.count(F.lit(1)).alias("customers")).where(
        F.col("customers") >= min_customers)
    frequent = bought.join(products.select("product"), "product", "left_semi")
    blocks = frequent.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = frequent.join(blocks, "customer_id").withColumn("own", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = dealt.select("customer_id", F.col("product").alias("a"), F.col("own").alias("i"), other.alias("j"))
    two = dealt.select("customer_id", F.col("product").alias("b"), F.col("own").alias("j"), other.alias("i"))
    both = (one.join(two, ["customer_id", "i", "j"]).where("a < b").groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("customers_both")).where(F.col("customers_both") >= min_customers))
    buyers = bought.select("customer_id").distinct().agg(F.count(F.lit(1)).alias("buyers"))  # one row
    for end in "ab":
        both = both.join(products.select(F.col("product").alias(end), F.col("customers").alias(f"customers_{end}")), end)
    lift = F.col("customers_both") * F.col("buyers") / (F.col("customers_a") * F.col("customers_b"))
    return both.crossJoin(F.broadcast(buyers)).select(
        F.col("a").cast("string").alias("product_a"), F.col("b").cast("string").alias("product_b"), "customers_a",
        "customers_b", "customers_both", lift.alias("lift"))
