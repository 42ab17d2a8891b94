"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a table of the
same columns; the last returns the packed pieces. ``run`` writes every stage's result to
the shared checkpoint folder, so that a lost executor costs at most one stage. Null texts
count as empty; the language stage drops them, as it does all texts of no known language.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qafila.llm import language, mixing, neardup, packing, quality, queries, tokens
from qafila.llm.shared import keep


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn by importance towards those labelled good."""
    good = queries.table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0")
    return quality.resample(docs, good).where("kept").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in one of the languages that the corpus declares."""
    judged = language.identify_languages(docs, language.fit_languages(docs), declared="lang", host="source")
    return judged.where("language_known").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate documents so that small sources gain weight."""
    return mixing.mix(docs).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packing.pack(docs, tokens.tokenizer_file("byte_bpe_50k.json"), queries.END_TOKEN)


STAGES = [
    ("quality classifier", good_documents),
    ("language ID", known_languages),
    ("near-duplicates", distinct_documents),
    ("source mixing", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
