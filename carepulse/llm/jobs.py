"""Ready-to-run corpus jobs: each reads its tables from a folder and returns a result.

Every job has the signature ``job(spark, folder) -> DataFrame`` where
``folder`` holds one ``<table>.parquet`` dataset per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import exact_copies as copies
from carepulse.llm import (byte_pairs, filter_audit, infilling, language_tags, near_copies, quality_ranking, quality_rules, secrets,
                           source_mixing, toxicity, url_rules)
from carepulse.llm.samples import fold
from carepulse.sources.tables import read_table

#: Rank file of the tokenizer that the corpus is encoded with.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The standing URL rules: verdict and host/path prefix.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def in_snapshot(doc_id: Column) -> Column:
    """Half of the corpus, by id hash, stands for the snapshot taken before the batch came in."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document among texts that share 85 of 100 runs of four words."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), width=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A fifth of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language_tags.train_languages(docs, docs.select("doc_id", "lang").where(~held_out))
    return language_tags.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. A third of the ids is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality_ranking.train_quality(docs, labels.where(~held_out))
    return quality_ranking.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text digest."""
    docs = read_table(spark, folder, "documents")
    return copies.exact_copies(docs, in_snapshot(F.col("doc_id")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = source_mixing.mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), most=3.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    ``tokenizer_folder`` holds the rank file, and defaults to ``TOKENIZER_DIR``.
    """
    ranks = byte_pairs.load_ranks(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_pairs.token_digests(byte_pairs.encode_documents(read_table(spark, folder, "documents"), ranks))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measurements and verdict, and whether it fails the two base rules."""
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(read_table(spark, folder, "documents")), "v2")
    base = F.col("failed").bitwiseAND(F.lit(quality_rules.policy_mask("v1"))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failed")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, winning URL rule and verdict."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of what the patterns find, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != secrets.KINDS[secrets.FORMAT])
    return found.select("doc_id", *[of(kind) for kind in secrets.KINDS[:secrets.FORMAT]],
                        F.sha2(joined(patterns), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per source, in every order that they could run in."""
    return filter_audit.filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form of every document's fill-in-the-middle output, with digests of it and of the text restored from it."""
    return infilling.output_digests(read_table(spark, folder, "documents"))
