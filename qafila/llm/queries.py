"""Jobs over a folder of tables: each applies one corpus operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qafila.llm import (language, mixing, neardup, neighbours, packing, passages, quality, repetitions, rules, sharding,
                        tokens)

#: Id of the end-of-text token in the byte-level vocabulary's training sequences.
END_TOKEN = 2


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences of 1024 tokens."""
    pieces = packing.pack(table(spark, sf_dir, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"), END_TOKEN)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    counted = tokens.count_tokens(table(spark, sf_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one kept of each."""
    groups = neardup.near_duplicates(table(spark, sf_dir, "documents"), words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents an importance resampling towards the documents labelled good keeps."""
    good = table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0")
    judged = quality.resample(table(spark, sf_dir, "documents"), good)
    return judged.select("doc_id", "log_importance", "draw_key", "kept")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document from its text, its declared language and its source."""
    docs = table(spark, sf_dir, "documents")
    judged = language.identify_languages(docs, language.fit_languages(docs), declared="lang", host="source")
    return judged.select("doc_id", "source", F.col("lang").alias("declared"), "language", "language_probability",
                         F.col("language_known").alias("kept"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page from its text, markup, address suffix and host."""
    pages = table(spark, sf_dir, "pages").withColumns({
        "text": F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " "),
        "declared": F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([\w-]+)""", 1)})
    model = language.fit_languages(table(spark, sf_dir, "documents"))
    judged = language.identify_languages(pages, model, declared="declared", url="url")
    return judged.select("page_id", "url", "declared", "language", "language_probability", "language_known")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = rules.apply_rules(table(spark, sf_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "failed_rule", "kept")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents replicated so that small sources gain weight, in shuffled order."""
    return mixing.mix(table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes; equal texts share a shard."""
    return sharding.shard(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, and a digest of the others."""
    left = passages.remove_repeated_passages(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = repetitions.collapse_runs(docs)
    # arrays compare field by field: the longest run first, of equal ones the one that starts first
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.back"), F.col("longest.length"), -F.col("longest.short")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
