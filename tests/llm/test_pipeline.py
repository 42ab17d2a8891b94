"""The whole corpus pipeline and the jobs over folders, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qafila.llm import language, neardup, neighbours, queries
from qafila.llm.shared import sum_arrays

ENGLISH = "the quiet river runs past old stone houses and green hills while children play near the bridge".split()
GERMAN = "der stille fluss zieht an alten häusern vorbei und die kinder spielen gern unter der hohen brücke".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: 80 in two languages, five copies of the first, null, empty and blank ones."""
    random = np.random.default_rng(1)
    found = [" ".join(random.choice(ENGLISH if i % 2 else GERMAN, 60)) for i in range(80)]
    return [*found, *found[:1] * 5, None, "", " \n"]


def write_tables(spark, folder, texts):
    rows = [(i, t, "en" if i % 2 else "de", "web" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    rows = [(i, t, "de" if t == texts[0] else lang, *rest) for i, t, lang, *rest in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(len(rows))], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs


def test_pipeline_stages_take_effect(spark, scratch_dir, texts):
    docs = write_tables(spark, scratch_dir, texts)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language ID"](spark, docs, scratch_dir)
    assert known.columns == docs.columns
    assert {r.doc_id for r in known.collect()} == set(range(85))
    distinct = stages["near-duplicates"](spark, known, scratch_dir)
    assert sorted(r.doc_id for r in distinct.collect()) == list(range(80))
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    found = {r.doc_id for r in pieces}
    assert found <= set(range(85)) and len(found) > 30
    assert len(found & {0, *range(80, 85)}) <= 1


def test_pipeline_of_an_empty_table(spark, scratch_dir):
    write_tables(spark, scratch_dir, [None]).limit(0).write.parquet(f"{scratch_dir}/empty/documents.parquet")
    spark.read.parquet(f"{scratch_dir}/labels.parquet").limit(0).write.parquet(f"{scratch_dir}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0


def test_page_languages(spark, scratch_dir, texts):
    write_tables(spark, scratch_dir, texts)
    pages = [(1, "https://a.example.com/x", f"<html lang='de'><script>var der = 1</script><p>{texts[1]}</p></html>"),
             (2, "https://b.example.de/", f"<html><body>{texts[2]}</body></html>"),
             (3, None, None), (4, "no address", "<html lang=en></html>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    rows = {r.page_id: (r.language, r.language_known) for r in queries.page_languages(spark, scratch_dir).collect()}
    assert rows == {1: ("en", True), 2: ("de", True), 3: ("und", False), 4: ("und", False)}


def test_text_overrules_a_wrong_declaration(spark, scratch_dir, texts):
    docs = write_tables(spark, scratch_dir, texts).where("doc_id < 80")
    wrong = docs.withColumn("lang", F.when(F.col("doc_id") < 6, F.lit("de")).otherwise(F.col("lang")))
    judged = language.identify_languages(wrong, language.fit_languages(wrong), declared="lang", host="source")
    assert {r.doc_id: r.language for r in judged.collect()} == {i: "en" if i % 2 else "de" for i in range(80)}


def test_host_priors_equal_brute_force(spark):
    seen = [("a.x.org", "x.org", 0)] * 3 + [("b.x.org", "x.org", 1)] * 5 + [("c.y.org", "y.org", 1), ("", "", 0)]
    found = language.host_priors(spark.createDataFrame(seen, "host string, domain string, guess int"), ["de", "en"])
    weight = language.PRIOR_TEXTS
    for r in found.collect():
        share = np.array([(sum(g == i for _, _, g in seen) + 1) / (len(seen) + 2) for i in (0, 1)])
        domain = next(d for h, d, _ in seen if h == r.host)
        for column, value in ((1, domain), (0, r.host)):
            own = np.array([sum(s[2] == i for s in seen if s[column] == value) for i in (0, 1)])
            share = (own + weight * share) / (own.sum() + weight)
        assert np.exp(r.prior) == pytest.approx(share)


def test_columns_of_any_name_are_kept(spark, texts):
    columns = ["row", "id", "key", "name", "host", "copies", "_source", "_name", "_good"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts[:12])], "doc_id long, text string, source string")
    docs = docs.select("*", *(F.lit(c).alias(c) for c in columns))
    model = language.fit_languages(docs.withColumn("lang", F.lit("en")))
    for result in (neardup.without_near_duplicates(docs), language.identify_languages(docs, model, host="source"),
                   corpus_pipeline.weighted_sources(spark, docs, ""),
                   corpus_pipeline.quality.resample(docs, docs.select("doc_id"))):
        rows = result.select(columns).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(columns)]


def test_arrays_summed_over_many_tasks(spark):
    rows = spark.range(0, 3000, 1, 600)
    total = sum_arrays(rows, lambda b: np.outer([1, 2], np.bincount(b["id"] % 10, minlength=10)), (2, 10), block=4)
    assert total.tolist() == [[300.0] * 10, [600.0] * 10]


def test_vectors_of_different_lengths_are_refused(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="between 1 and 2 components"):
        neighbours.nearest_neighbours(table, F.col("vec_id") == 0)
