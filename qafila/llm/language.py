"""Language identification that weighs several kinds of evidence by Bayes' rule.

The text speaks through character n-gram models, the markup through the language it
declares, the address through its country suffix, and the host through the languages
of its other texts. Host priors are counted by grouped aggregation and smoothed
towards those of the host's domain, and these towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qafila.llm.features import BUCKETS, WIDTH, hashed_ngrams, sums_by_text
from qafila.llm.shared import keep, nested, short_batches, sum_arrays, unnested

#: Distinct texts from which a language's n-gram model is counted, at least; all of them if it has fewer.
LABELLED_TEXTS = 20_000
#: Share of each model that is spread evenly over all n-grams.
EVEN = 0.1
#: Name of the hypothesis that a text is in none of the known languages.
UNKNOWN = "und"
#: Chance that a declared language, or one that an address suffix stands for, is the true one.
TRUST_DECLARED, TRUST_SUFFIX = 0.9, 0.7
#: Texts that the domain's (or the corpus's) shares count for in a host's (or domain's) prior.
PRIOR_TEXTS = 10.0
#: Language by country suffix where one is spoken by most.
SUFFIX_LANGUAGE = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en",
                   "au": "en", "ie": "en"}


def fit_languages(docs: DataFrame, label: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Known languages and the log probability of each n-gram bucket in them; :data:`UNKNOWN` comes last.

    Each language's distinct texts are drawn by hash at a rate of its own, so that a rare one is
    learnt from as many as it has, however large the table is.
    """
    short_batches(docs.sparkSession)
    labelled = docs.where(F.col(label).isNotNull() & (F.col(label) != UNKNOWN) & F.col(text).isNotNull()).select(
        F.col(label).alias("label"), F.col(text).alias("text"))
    sizes = labelled.groupBy("label").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).orderBy("label").collect()
    languages = [r["label"] for r in sizes]
    # The numbers of texts are estimates within a few percent; a quarter more is drawn to make up for that.
    limits = [F.when(F.col("label") == r["label"], F.lit(int(min(1.0, 1.25 * LABELLED_TEXTS / r["n"]) * (1 << 30))))
              for r in sizes]
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.coalesce(*limits, F.lit(0))
    sample = labelled.where(drawn).distinct()

    def count(batch: pd.DataFrame) -> np.ndarray:
        buckets, lengths = hashed_ngrams(batch["text"])
        at = np.repeat([languages.index(x) for x in batch["label"]], lengths)
        cells = np.bincount(at.astype(np.int64) * BUCKETS + buckets, minlength=(len(languages) + 1) * BUCKETS)
        return cells.reshape(-1, BUCKETS)

    counts = sum_arrays(sample, count, (len(languages) + 1, BUCKETS))
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    shares = (1 - EVEN) * shares + EVEN / BUCKETS
    shares[-1] = 1 / BUCKETS
    return [*languages, UNKNOWN], np.log(shares)


def _text_evidence(model: np.ndarray, texts: pd.Series) -> np.ndarray:
    buckets, lengths = hashed_ngrams(texts)
    return np.stack([sums_by_text(row[buckets], lengths) / WIDTH for row in model], axis=1)


def host_priors(guesses: DataFrame, languages: list[str]) -> DataFrame:
    """Per host, the smoothed log share of each language: ``host, prior``, from ``host, domain, guess``."""
    counts = keep(guesses.groupBy("host", "domain", "guess").count(), "host-counts")
    overall = {r["guess"]: r["n"] for r in counts.groupBy("guess").agg(F.sum("count").alias("n")).collect()}
    total = sum(overall.values())
    corpus = [(overall.get(i, 0) + 1) / (total + len(languages)) for i in range(len(languages))]

    per_host = counts.groupBy("host", "domain").agg(
        *(F.sum(F.when(F.col("guess") == i, F.col("count")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))))
    all_host = sum(F.col(f"n{i}") for i in range(len(languages)))
    all_domain = sum(F.col(f"d{i}") for i in range(len(languages)))
    per_domain = counts.groupBy("domain").agg(
        *(F.sum(F.when(F.col("guess") == i, F.col("count")).otherwise(0)).alias(f"d{i}") for i in range(len(languages))))

    def prior(i: int) -> Column:
        of_domain_i = (F.col(f"d{i}") + PRIOR_TEXTS * corpus[i]) / (all_domain + PRIOR_TEXTS)
        return F.log((F.col(f"n{i}") + PRIOR_TEXTS * of_domain_i) / (all_host + PRIOR_TEXTS))

    return per_host.join(per_domain, "domain").select(
        "host", F.array(*map(prior, range(len(languages)))).alias("prior"))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text",
                       declared: str | None = None, url: str | None = None, host: str | None = None,
                       least: float = 0.5) -> DataFrame:
    """Add ``language``, its ``language_probability`` and ``language_known`` to every row.

    ``declared`` names the column with the markup's language (of a tag like ``de-AT`` the first
    part counts), ``url`` that with the address, ``host`` that with the host, by default taken
    from the address. Evidence that is missing or null has no say. ``language_known`` is false
    where no known language reaches the probability ``least``; null and blank texts are unknown
    with probability 1. Repeated rows are judged alike, an empty table stays empty, and input
    columns named like added ones are replaced.
    """
    short_batches(docs.sparkSession)
    languages, logs = model
    nothing = F.lit(None).cast("string")
    name = F.col(host) if host else F.lower(F.regexp_extract(url, r"^[a-z]+://([^/:?#]+)", 1)) if url else nothing
    name = F.coalesce(name, F.lit(""))
    seen = nested(docs, name=name)
    content = F.coalesce(F.col("row")[text], F.lit(""))

    @F.pandas_udf("int")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_text_evidence(logs, texts).argmax(axis=1), dtype="int32")

    domain = F.regexp_extract("name", r"([^.]+\.[^.]+)$|$", 1)
    priors = keep(host_priors(seen.select(F.col("name").alias("host"), domain.alias("domain"),
                                          guess(content).alias("guess")), languages), "host-priors")

    def says(tags: pd.Series, trust: float) -> np.ndarray:
        """Log likelihood of a stated language under each true one; unknown statements say nothing."""
        out = np.zeros((len(tags), len(languages)))
        at = pd.Categorical(tags, categories=languages[:-1]).codes
        rows = np.flatnonzero(at >= 0)
        out[rows] = np.log((1 - trust) / max(1, len(languages) - 1))
        out[rows, at[rows]] = np.log(trust)
        return out

    @F.pandas_udf("language string, probability double")
    def decide(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, prior, tag, suffix in batches:
            score = _text_evidence(logs, texts) + np.stack(prior.to_numpy()) + says(tag, TRUST_DECLARED)
            score += says(suffix.map(SUFFIX_LANGUAGE), TRUST_SUFFIX)
            score[(texts.str.strip() == "").to_numpy()] = [-np.inf] * (len(languages) - 1) + [0.0]
            best = score.argmax(axis=1)
            share = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"language": np.array(languages)[best], "probability": share})

    tag = F.lower(F.regexp_extract(F.col("row")[declared], r"^\s*([A-Za-z]+)", 1)) if declared else nothing
    suffix = F.regexp_extract("name", r"\.([a-z]+)$", 1)
    judged = (seen.join(priors, F.col("name") == F.col("host"))
              .select("row", decide(content, "prior", tag, suffix).alias("found")))
    found, chance = F.col("found.language"), F.col("found.probability")
    return unnested(judged, docs.columns, language=found, language_probability=chance,
                    language_known=(found != UNKNOWN) & (chance >= least))
