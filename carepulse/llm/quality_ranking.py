"""Quality scores learned from preference pairs with the Bradley-Terry model.

Of a good and a bad document, the good one should win. The chance that it does
is the logistic function of the difference of their scores, and a score is a
weighted sum of a text's features. So the weights are those of a logistic
regression on feature differences. The cut between good and bad is the score
quantile at the share of bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.logistic import fit_preferences, sigmoid
from carepulse.llm.words import split_words, steps
from carepulse.session import written

#: Byte classes whose share in a text is a feature.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~_=+{}[]\\/", b"!?", b".,;:", b"\n")

#: Documents of the rarer and of the commoner label that are paired in one group, about.
RARER, COMMONER = 1_000, 50_000


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes, of distinct words and of distinct lines, word length and size."""
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.float64)
    raw = np.frombuffer(b"".join(x.as_py().encode() for x in texts), dtype=np.uint8)
    table = np.full(256, len(CLASSES), dtype=np.uint8)
    for k, members in enumerate(CLASSES):
        table[list(members)] = k
    kind = table[raw]
    special = np.flatnonzero(kind < len(CLASSES))
    owner = np.searchsorted(np.cumsum(size), special, side="right")
    shares = np.bincount(owner * len(CLASSES) + kind[special], minlength=len(texts) * len(CLASSES))
    shares = shares.reshape(len(texts), len(CLASSES)) / np.maximum(size, 1)[:, None]
    words = split_words(texts)
    distinct = np.unique(words.text * max(len(words.distinct), 1) + words.codes) // max(len(words.distinct), 1)
    n = np.maximum(words.counts, 1)
    # The share of distinct words falls with length in any text, so it is compared on the scale of the size.
    variety = np.log1p(np.bincount(distinct, minlength=len(texts))) - np.log1p(words.counts)
    lines = pc.split_pattern(texts, "\n")
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    coded = lines.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    kept = np.unique(of * max(len(coded.dictionary), 1) + code) // max(len(coded.dictionary), 1)
    fresh = np.bincount(kept, minlength=len(texts)) / np.maximum(np.bincount(of, minlength=len(texts)), 1)
    return np.column_stack([shares, variety, fresh, np.log1p(size / n), np.log1p(words.counts)])


def _labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of every labelled document: id, good, x.

    An id counts once, with its smallest label and features, however many rows
    have it. Features are far smaller than texts, so only they are shuffled.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            x = text_features(step.column("text"))
            ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
            yield pa.record_batch({"id": step.column("doc_id"), "x": pa.ListArray.from_arrays(ends, x.ravel())})

    ids = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id"))
           .agg((F.min(F.col("quality").cast("string")) == "1").alias("good")))
    found = docs.select("doc_id", "text").mapInArrow(features, "id long, x array<double>")
    return written(found.join(ids, "id").groupBy("id", "good").agg(F.min("x").alias("x")), "quality-features")


def _preference_pairs(rows: DataFrame, good: int, bad: int, pairs_per_row: int, seed: int) -> DataFrame:
    """Feature differences x of a good and a bad document. Every document meets ``pairs_per_row`` of the other label.

    Documents are dealt at random to groups with about ``RARER`` of the rarer
    label. Where that leaves many of the commoner one, they are dealt on to
    blocks, and the rarer ones go to each block.
    """
    groups = max(1, min(good, bad) // RARER)
    blocks = -(-max(good, bad) // (groups * COMMONER))
    own = F.array(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)))
    every = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    dealt = (rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
             .withColumn("block", F.explode(F.when(F.col("good") == F.lit(good < bad), every).otherwise(own))))

    def pair(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        x = np.stack(group.column("x").to_numpy())
        is_good = group.column("good").to_numpy()
        goods, bads = np.flatnonzero(is_good), np.flatnonzero(~is_good)
        if not len(goods) or not len(bads):
            return pa.table({"x": pa.array([], type=pa.list_(pa.float64()))})
        rng = np.random.default_rng([seed, group.column("group")[0].as_py(), group.column("block")[0].as_py()])
        winner = np.append(np.repeat(goods, pairs_per_row), rng.choice(goods, len(bads) * pairs_per_row))
        loser = np.append(rng.choice(bads, len(goods) * pairs_per_row), np.repeat(bads, pairs_per_row))
        apart = x[winner] - x[loser]
        return pa.table({"x": pa.ListArray.from_arrays(np.arange(0, apart.size + 1, x.shape[1], dtype=np.int32), apart.ravel())})

    return written(dealt.groupBy("group", "block").applyInArrow(pair, "x array<double>"), "quality-pairs")


def train_quality(docs: DataFrame, labels: DataFrame, pairs_per_row: int = 4, ridge: float = 1.0,
                  seed: int = 7) -> QualityModel:
    """Fits the ranking on every document that ``labels`` (doc_id, quality) has a label for.

    Without both a good and a bad document there is no pair to learn from, and
    every text scores 0.5.
    """
    wide = len(CLASSES) + 4
    rows = _labelled_features(docs, labels)
    x = [F.col("x")[k] for k in range(wide)]
    told = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"),
                    F.array(*[F.avg(c) for c in x]).alias("mean"), F.array(*[F.stddev_pop(c) for c in x]).alias("spread")).first()
    good, bad = told["good"], told["bad"]
    if not good or not bad:
        return QualityModel(np.zeros(wide), np.ones(wide), np.zeros(wide), 0.0)
    mean, spread = np.array(told["mean"]), np.array(told["spread"]) + 1e-9
    weights = fit_preferences(_preference_pairs(rows, good, bad, pairs_per_row, seed), spread, ridge)
    score = sum((c - float(m)) * float(w) for c, m, w in zip(x, mean, weights / spread))
    # The cut lies between the last score that counts as bad and the next one.
    total = good + bad
    last, following = rows.agg(F.percentile_approx(score, [(bad - 0.5) / total, (bad + 0.5) / total], 1_000_000).alias("ends")).first()["ends"]
    return QualityModel(mean, spread, weights, last + (following - last) * good / total)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Quality of every row's whole text: doc_id, score from 0 to 1, predicted (1 from 0.5 on).

    A score of 0.5 is the cut. A null text counts as empty. Repeated rows are
    scored each. Extra columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            z = (text_features(step.column("text")) - model.mean) / model.spread
            yield pa.record_batch({"doc_id": step.column("doc_id"), "score": sigmoid(z @ model.weights - model.cut)})

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
