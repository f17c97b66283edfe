"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Training counts in how many toxic and clean documents each n-gram occurs.
N-grams whose counts differ most become the features. A feature's value is its
log-count ratio where the document has it, and 0 elsewhere. A logistic
regression then weighs the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.logistic import fit_logistic, sigmoid
from carepulse.llm.samples import labelled_sample
from carepulse.llm.words import split_words, steps, word_grams

#: Lengths of the n-grams, in characters, with a space at each end of a word.
ORDERS = (3, 4, 5, 6)


class ToxicityModel(NamedTuple):
    grams: np.ndarray  # hashes of the chosen n-grams, sorted
    weights: np.ndarray  # weight times log-count ratio of each
    bias: float


def _grams_by_text(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as (text, position in ``known``) pairs, and ``known``.

    ``known`` holds sorted hashes and by default all n-grams of these texts.
    """
    words = split_words(pc.utf8_lower(texts))
    word, gram = word_grams(words.distinct, ORDERS)
    if known is None:
        known, at = np.unique(gram, return_inverse=True)
    elif len(known):
        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        hit = known[at] == gram
        word, at = word[hit], at[hit]
    if not len(known) or not len(at):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), known
    order = np.argsort(word, kind="stable")
    at = at[order]
    per_word = np.bincount(word, minlength=len(words.distinct))
    uses = np.flatnonzero(per_word[words.codes])
    # One entry per text and distinct word, then one per n-gram of that word.
    text, code = np.divmod(np.unique(words.text[uses] * len(words.distinct) + words.codes[uses]), len(words.distinct))
    n = per_word[code]
    first = np.cumsum(per_word) - per_word
    pick = np.repeat(first[code] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    text, at = np.divmod(np.unique(np.repeat(text, n) * len(known) + at[pick]), len(known))
    return text, at, known


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in steps(batches, step_bytes=1 << 20):
        toxic = np.array([x == "1" for x in step.column("label").to_pylist()], dtype=bool)
        text, at, distinct = _grams_by_text(step.column("text"))
        bad = np.bincount(at, weights=toxic[text], minlength=len(distinct)).astype(np.int64)
        yield pa.record_batch({"gram": distinct.view(np.int64), "toxic": bad,
                               "clean": np.bincount(at, minlength=len(distinct)) - bad})


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, features: int = 800,
                   least_count: int = 3, ridge: float = 0.5) -> ToxicityModel:
    """Fits the classifier on up to ``most_rows`` rows of ``labels`` (doc_id, toxic).

    Without both a toxic and a clean document the model has no features and
    scores every text by the share of toxic ones.
    """
    sample = labelled_sample(docs, labels, "toxic", most_rows)
    sizes = dict.fromkeys(("0", "1"), 0) | {r["label"]: r["n"] for r in
                                            sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = sizes["1"], sizes["0"]
    share = np.log((bad + 1) / (good + 1))
    if not bad or not good:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), float(share))
    p, q = (F.col("toxic") + 1) / (bad + 2), (F.col("clean") + 1) / (good + 2)
    both = (F.col("toxic") + F.col("clean")) / (bad + good)
    gap = F.abs(F.col("toxic") / bad - F.col("clean") / good) / F.sqrt(both * (1 / bad + 1 / good))
    counts = (sample.mapInArrow(_count_grams, "gram long, toxic long, clean long").groupBy("gram")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= least_count))
    chosen = counts.select("gram", F.log(p / q).alias("ratio"), gap.alias("gap")).orderBy(
        F.desc("gap"), "gram").limit(features).collect()
    grams = np.array([r["gram"] for r in chosen], dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams, ratio = grams[order], np.array([r["ratio"] for r in chosen])[order]

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            text, gram, _ = _grams_by_text(step.column("text"), grams)
            ends = np.searchsorted(text, np.arange(step.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({"label": step.column("label"),
                                   "found": pa.ListArray.from_arrays(ends, gram.astype(np.int32))})

    rows = sample.mapInArrow(present, "label string, found array<int>").collect()
    x = np.zeros((len(rows), len(grams) + 1))
    x[:, -1] = 1.0
    for i, row in enumerate(rows):
        x[i, row["found"]] = ratio[row["found"]]
    w = fit_logistic(x, np.array([float(r["label"] == "1") for r in rows]), ridge)
    return ToxicityModel(grams, w[:-1] * ratio, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every row's whole text: doc_id, score from 0 to 1, predicted (1 from 0.5 on).

    A null text counts as empty and gets the score of a text without features.
    Repeated rows are scored each. Extra columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            text, gram, _ = _grams_by_text(step.column("text"), model.grams)
            total = np.bincount(text, weights=model.weights[gram], minlength=step.num_rows) + model.bias
            yield pa.record_batch({"doc_id": step.column("doc_id"), "score": sigmoid(total)})

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
