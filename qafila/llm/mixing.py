"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: its wanted share of the output over its share
of the input. Each document appears as often as a Poisson variable with that mean
says, drawn by inverting the distribution at a number hashed from the document, so
that a rerun repeats the same copies. The copies are then shuffled across the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.llm.shared import keep, nested, unnested


def cumulative_poisson(rate: float) -> tuple[int, list[float]]:
    """The smallest count worth considering and the distribution function from there on, up to all but 1e-15."""
    first = max(0, int(rate - 9 * np.sqrt(rate) - 9))
    counts = np.arange(1, int(rate + 9 * np.sqrt(rate) + 30))
    log_terms = np.concatenate([[0.0], np.cumsum(np.log(rate) - np.log(counts))]) - rate if rate else np.array([0.0])
    return first, np.cumsum(np.exp(log_terms))[first:].tolist()


def source_rates(docs: DataFrame, weights: dict[str, float] | None, exponent: float, source: str,
                 text: str) -> DataFrame:
    """Per source, its repetition rate and the table to invert: ``_source, rate, first, below``."""
    size = F.sum(F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1).cast("double")
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(size.alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        by_name = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        wanted = sizes.withColumn("weight", F.coalesce(F.try_element_at(by_name, F.col("_source")), F.lit(0.0)))
    total = wanted.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    rated = wanted.crossJoin(F.broadcast(total)).select(  # one row
        "_source", (F.col("weight") / F.col("weights") * F.col("all") / F.col("size")).alias("rate"))

    @F.pandas_udf("first int, below array<double>")
    def invert(rate: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cumulative_poisson(r) for r in rate], columns=["first", "below"])

    return rated.withColumn("t", invert("rate")).select("_source", "rate", "t.*")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, seed: int = 0,
        doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Replicate documents so that sources take their target shares of the text, and shuffle.

    ``weights`` gives the target share of each source (unnamed ones get none); without it,
    shares follow the sources' sizes to the power ``exponent``, which favours small ones. The
    output is as large as the input on average. Adds ``copy`` (from 1) and replaces any input
    column of that name. A null source is a source of its own, which only ``exponent`` can
    weigh; null texts and ids take part; rows equal in id and text get equal counts; an empty
    table stays empty.
    """
    rates = keep(source_rates(docs, weights, exponent, source, text), "source-rates")
    seeded = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    uniform = (F.pmod(seeded, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    copies = F.col("first") + F.size(F.filter("below", lambda p: p < F.col("u")))
    counted = (nested(docs, u=uniform, own=F.col(source), id=F.col(doc_id), content=F.xxhash64(text))
               .join(rates, F.col("own").eqNullSafe(F.col("_source")))
               .withColumn("copies", copies).where("copies > 0")
               .select("row", "id", "content", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))
    order = F.xxhash64(F.lit(seed + 1), "id", "content", "copy")
    shuffled = counted.select("row", "copy", order.alias("order")).repartition("order").sortWithinPartitions("order")
    return unnested(shuffled, docs.columns, copy=F.col("copy"))
