"""Matching products by the words of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def name_words(name: Column) -> Column:
    """The distinct runs of letters, marks and digits in a name, lower-cased and sorted."""
    return F.array_sort(F.array_distinct(F.transform(
        F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), lambda w: F.lower(w))))


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of word sets (``words`` of each side, distinct) that share at least ``least`` of their union.

    Returns ``left_words, right_words, similarity``. Each set's words are put in one order, the rarest
    first. Two sets that are similar enough share a word among their first ``n - ceil(least * n) + 1``, so only
    sets that meet in an index of these words are compared; common words are rarely among them.
    """
    def exploded(sets: DataFrame) -> DataFrame:
        return sets.select("words", F.explode("words").alias("word"))

    use = exploded(left).unionByName(exploded(right)).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))

    def index(sets: DataFrame, name: str) -> DataFrame:
        n = F.size("words")
        ordered = (exploded(sets).join(use, "word").groupBy("words")
                   .agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("rare")))
        first = n - F.ceil(n * least - 1e-9).cast("int") + 1
        return ordered.select(F.col("words").alias(name), F.explode(F.slice("rare.word", F.lit(1), first)).alias("word"))

    pairs = index(left, "left_words").join(index(right, "right_words"), "word").drop("word").distinct()
    shared = F.size(F.array_intersect("left_words", "right_words"))
    similarity = shared / (F.size("left_words") + F.size("right_words") - shared)
    return pairs.withColumn("similarity", similarity).where(F.col("similarity") >= least)


def similar_products(prices: DataFrame, products: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Per competitor product name, our products whose names share the most words with it, all of them if they tie.

    ``offers`` counts the prices with that name. A name without a similar product stays, with NULLs.
    """
    offers = (prices.where(F.col("product_name").isNotNull()).groupBy(F.lower("product_name").alias("competitor_product"))
              .agg(F.count(F.lit(1)).alias("offers")).withColumn("left_words", name_words(F.col("competitor_product"))))
    ours = products.select("product_id", name_words(F.col("product_name")).alias("right_words"))
    sets = [df.select(F.col(c).alias("words")).where(F.size(c) > 0).distinct()
            for df, c in ((offers, "left_words"), (ours, "right_words"))]
    ranked = F.rank().over(Window.partitionBy("left_words").orderBy(F.desc("similarity")))
    best = similar_sets(*sets, min_similarity).withColumn("place", ranked).where("place = 1").drop("place")
    return (offers.join(best.join(ours, "right_words"), "left_words", "left")
            .select("competitor_product", "product_id", "similarity", "offers"))
