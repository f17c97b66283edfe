"""Every stage of the corpus pipeline over odd rows, and over none. The texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carepulse.llm import byte_pairs, jobs

BASE = [f"word{i}" for i in range(80)]
TEXTS = [None, "", "12 34", " ".join(BASE), " ".join(BASE), " ".join([*BASE, "more"]), "short text", "long " * 20_000,
         "ünï çödé 😀", "a quite different text\nof two lines"]
# The last columns have names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id long, size string, document string, "
          "score string, copies string, sha string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], ["b", None, "a"][i % 3], None, 1, "s", "d", "x", "c", "h")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], rows[6]], SCHEMA)


def test_stages_take_effect_one_after_the_other(spark, docs):
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_out = stage(spark, docs, "").checkpoint()
        assert docs_out.columns == docs.columns
        left.append(sorted(r["doc_id"] for r in docs_out.select("doc_id").collect()))
        docs = docs_out
    # Texts without a letter go, then exact copies but the largest id, then near copies but the smallest.
    assert left[0] == [3, 4, 5, 6, 6, 6, 7, 8, 9]
    assert left[1] == [4, 5, 6, 7, 8, 9]
    assert left[2] == [4, 6, 7, 8, 9]
    assert set(left[3]) <= set(left[2])
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    decoded = sorted(bytes(r["decoded"]) for r in byte_pairs.decode_documents(ids, ranks).collect())
    assert decoded == sorted(r["text"].encode() for r in docs.select("text").collect())


def test_texts_in_no_learned_language_go(spark, sf001):
    # Made up: plain sentences in Finnish, Polish, Russian and Greek.
    foreign = ["Tämä on tavallinen suomenkielinen lause, jossa kerrotaan säästä ja ihmisistä kaupungissa.",
               "To jest zwykłe zdanie po polsku o pogodzie i ludziach w mieście.",
               "Это обычное предложение на русском языке о погоде и людях в городе.",
               "Το σημερινό κείμενο είναι στα ελληνικά και μιλά για τον καιρό"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # A tenth of the clean documents has no label.
    clean = docs.withColumn("lang", F.when(F.col("doc_id") % 10 != 0, F.col("lang")))
    more = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], clean.schema)
    left = corpus_pipeline.known_language(spark, clean.unionByName(more), "")
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(r["doc_id"] for r in docs.collect())


def test_texts_without_a_letter_go_even_if_no_language_is_known(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.known_language(spark, unlabelled, "")
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 6, 6, 6, 7, 8, 9]


def test_near_copies_go_by_row_where_ids_are_null_or_repeated(spark):
    near, other = [" ".join([*BASE, end]) for end in ("a", "b", "c", "d")], [f"o{i}" for i in range(40)]
    nulls = [" ".join([*other, end]) for end in ("x", "y")]
    rows = [(1, near[0]), (2, near[1]), (2, "another text with id two"), (1, near[2]), (None, near[3]),
            (None, "another text without id"), (None, nulls[0]), (None, nulls[1]), (5, "twice the same row"), (5, "twice the same row")]
    kept = corpus_pipeline.one_of_similar_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    texts = [r["text"] for r in kept]
    assert [r["doc_id"] for r in kept if r["text"] in near] == [1]
    assert len([t for t in texts if t in nulls]) == 1
    assert sorted(t for t in texts if t not in near + nulls) == [
        "another text with id two", "another text without id", "twice the same row"]


def test_stages_take_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").count() == 0
