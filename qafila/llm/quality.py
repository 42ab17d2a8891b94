"""Quality selection by importance resampling.

Two generative models over hashed character n-grams are counted: one of text known
to be good, one of the whole corpus. A document's importance is the ratio of its
probabilities under both; documents are drawn without replacement in proportion to
it by adding Gumbel noise to its logarithm and taking the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.llm.features import BUCKETS, WIDTH, hashed_ngrams, sums_by_text
from qafila.llm.shared import keep, short_batches, sum_arrays

#: Labelled good documents from which the target model is counted, at most.
TARGET_ROWS = 20_000
#: N-grams of the corpus, in its own proportions, that the target model starts from.
PRIOR_NGRAMS = 5_000_000
#: Bins of one pass over the keys when the k-th largest is searched.
BINS = 4096


def fit_log_ratio(docs: DataFrame, good: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  prior: float = PRIOR_NGRAMS) -> np.ndarray:
    """Log ratio of target to corpus probability per n-gram bucket.

    ``good`` holds ids of good documents; at most :data:`TARGET_ROWS` of them, chosen by
    hash, are used. The corpus model counts every document.
    """
    chosen = (good.select(F.col(doc_id).alias("_good")).where("_good is not null").distinct()
              .orderBy(F.xxhash64("_good"), "_good").limit(TARGET_ROWS))
    texts = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = texts.join(F.broadcast(chosen), F.col("_id") == F.col("_good"), "left").select(
        F.col("_good").isNotNull().alias("good"), "text")

    def count(batch: pd.DataFrame) -> np.ndarray:
        buckets, lengths = hashed_ngrams(batch["text"])
        of_good = np.repeat(batch["good"].to_numpy(dtype=bool), lengths)
        return np.stack([np.bincount(buckets[of_good], minlength=BUCKETS), np.bincount(buckets, minlength=BUCKETS)])

    counts = sum_arrays(marked, count, (2, BUCKETS))
    target, corpus = counts[0], counts[1] + 1e-3
    corpus /= corpus.sum()
    return np.log((target + prior * corpus) / (target.sum() + prior) / corpus)


def with_importance(docs: DataFrame, log_ratio: np.ndarray, seed: int = 0, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Add ``log_importance`` and ``draw_key`` (the same plus Gumbel noise from a hash of id and text).

    N-grams overlap, so their summed log ratios are divided by the n-gram's width.
    """
    @F.pandas_udf("double")
    def importance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            buckets, lengths = hashed_ngrams(texts)
            yield pd.Series(sums_by_text(log_ratio[buckets], lengths) / WIDTH)

    content = F.coalesce(F.col(text), F.lit(""))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), content), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (docs.withColumn("log_importance", importance(content))
            .withColumn("draw_key", F.col("log_importance") - F.log(-F.log(uniform))))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column, by counting bins ever more finely; only counts reach the driver."""
    if k <= 0:
        return float("inf")
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None:
        return float("-inf")
    while low < high:
        step = (high - low) / BINS
        if not step or low + step == low:
            break
        inside = values.where(F.col(column).between(low, high))
        at = F.least(F.floor((F.col(column) - low) / step), F.lit(BINS - 1)).alias("bin")
        bins = inside.groupBy(at).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"),
                                      F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
    return low


def resample(docs: DataFrame, good: DataFrame, size: int | None = None, seed: int = 0, doc_id: str = "doc_id",
             text: str = "text", prior: float = PRIOR_NGRAMS) -> DataFrame:
    """Add ``log_importance``, ``draw_key`` and ``kept``: whether the document is among the ``size`` drawn.

    Without ``size``, as many are drawn as look like the target: the sum of the importances, in which none
    counts for more than one document. Which ones are drawn depends on the full importances.
    ``prior`` is the weight, in n-grams, with which the target model leans on the corpus; a small
    corpus needs a small one. Null texts are judged as empty ones; rows without an id take part;
    rows equal in id and text share a key and are drawn together, all of them if they tie for
    the last place. Empty tables stay empty; input columns named like added ones are replaced.
    """
    short_batches(docs.sparkSession)
    ratio = fit_log_ratio(docs, good, doc_id, text, prior)
    scored = with_importance(docs, ratio, seed, doc_id, text)
    keys = keep(scored.select("log_importance", "draw_key"), "draw-keys")
    if size is None:
        size = round(keys.agg(F.coalesce(F.sum(F.exp(F.least("log_importance", F.lit(0.0)))), F.lit(0.0))).first()[0])
    return scored.withColumn("kept", F.col("draw_key") >= kth_largest(keys, "draw_key", size))
