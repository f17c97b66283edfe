"""From raw documents to token ids: each stage reads what the one before has kept.

A stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read back as the next stage's documents. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import byte_pairs, exact_copies, jobs, language_tags, near_copies, source_mixing
from carepulse.session import work_folder
from carepulse.sources.tables import read_table


#: Least score of a document whose language isn't given: all of 10,000 labelled documents in four languages reach it.
#: Six of eight sentences in other languages scored less, and two up to 0.6, so some texts that look like a learned
#: language still pass. With one or two learned languages, all do.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, and those in none of the learned languages.

    A document labelled with a learned language is in it. Any other one needs a
    score of ``LEAST_SCORE``. With no labelled document to learn from, no
    language can be told, and all documents with a letter stay.
    """
    model = language_tags.train_languages(docs, docs.select("doc_id", "lang"))
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    told = language_tags.tag_documents(whole, model, keep=["document"])
    known = F.col("document.lang").isin(model.languages) | (F.col("score") >= LEAST_SCORE)
    return told.where((F.col("lang_pred") != language_tags.UNKNOWN) & known).select("document.*")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_copies.drop_exact_copies(docs, jobs.in_snapshot(F.col("doc_id")))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near copies, the one with the smallest id."""
    return near_copies.drop_near_copies(docs, width=5, percent=80)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins the documents of each source to its share of the mix."""
    return source_mixing.mixed_documents(docs, weights=(5, 2, 1), most=3.0)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: doc_id, ids."""
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    return byte_pairs.encode_documents(docs, ranks).select("doc_id", "ids")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_similar_texts),
    ("source mix", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``, through tables in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    out = f"{work_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
