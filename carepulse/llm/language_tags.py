"""Language identification by tagging every word with a linear-chain random field.

A word's features are its beginnings and endings, its inner n-grams and its
entries in word lists learned per language. Transition weights say how seldom
neighbouring words change language. Both are fitted together, on training
lines of different languages joined one after the other, so that the model
learns what a switch within a text looks like. Forward-backward passes give
each word its chances over all languages, and a text's language is the one
with the largest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.llm.samples import labelled_sample
from carepulse.llm.words import split_words, steps, word_grams

UNKNOWN = "und"
#: Name of the copy of the text that is tagged, with nulls as empty.
WHOLE_TEXT = "_whole_text"
#: N-gram lengths. With a space at each end of a word, they hold its affixes of one to three characters too.
ORDERS = (2, 3, 4)
FEATURE_BITS = 16
#: Words that one pass runs over. Longer texts are cut into stretches, and what a stretch says of the next is carried on.
STRETCH = 1000
#: Text that is tagged at once. Every word takes several numbers per language, some 40 times the text's own size in all.
TAGGED_BYTES = 1 << 20


class LanguageModel(NamedTuple):
    languages: list[str]
    lexicon: np.ndarray  # sorted hashes of listed words
    listed: np.ndarray  # language of each
    weights: np.ndarray  # feature by language
    switch: np.ndarray  # language by next language


def _whole_words(word: np.ndarray, gram: np.ndarray, n_words: int) -> np.ndarray:
    """One hash per word, from all of its n-grams."""
    order = np.argsort(word, kind="stable")
    mixed = (gram * (gram >> np.uint64(7) | np.uint64(1)))[order]
    return np.add.reduceat(np.append(mixed, np.uint64(0)), np.searchsorted(word[order], np.arange(n_words)))


def _features(words: pa.Array, lexicon: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) pairs: hashed n-grams, and one feature per language for its word list."""
    word, gram = word_grams(words, ORDERS)
    found = (gram >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    if not len(lexicon) or not len(words):
        return word, found
    own = _whole_words(word, gram, len(words))
    at = np.minimum(np.searchsorted(lexicon, own), len(lexicon) - 1)
    hit = np.flatnonzero(lexicon[at] == own)
    return np.append(word, hit), np.append(found, (1 << FEATURE_BITS) + listed[at[hit]])


def _scores(pairs: tuple[np.ndarray, np.ndarray], n_words: int, weights: np.ndarray) -> np.ndarray:
    """Sum of feature weights per word and language."""
    return np.column_stack([np.bincount(pairs[0], weights=w[pairs[1]], minlength=n_words) for w in weights.T])


class Passes(NamedTuple):
    """What a forward and a backward pass leave at each word, scaled per word."""

    local: np.ndarray  # chance of the word's own features, by language
    step: np.ndarray  # weight of a language and the next
    ahead: np.ndarray  # all words up to this one
    behind: np.ndarray  # all words after this one

    def word_chances(self) -> np.ndarray:
        """Each word's chances over the languages."""
        both = self.ahead * self.behind
        return both / both.sum(axis=1, keepdims=True)

    def expected_steps(self, second: np.ndarray) -> np.ndarray:
        """Expected number of steps between each two languages, into the words at ``second``."""
        before, after = self.ahead[second - 1], (self.local * self.behind)[second]
        total = ((before @ self.step) * after).sum(axis=1, keepdims=True)
        return self.step * ((before / total).T @ after)


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


def _carried(local: np.ndarray, step: np.ndarray, start: np.ndarray, sizes: np.ndarray, text: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """What the stretches before and after each one say of its first and last word.

    ``text`` numbers the text that a stretch is from. Each stretch of a cut text
    becomes one matrix first, so that only matrices are run through in order.
    """
    k = len(step)
    before, after = np.ones((len(sizes), k)), np.ones((len(sizes), k))
    follows = np.append(False, text[1:] == text[:-1])
    cut = np.flatnonzero(follows | np.append(follows[1:], False))
    through = np.eye(k)[None] * local[start[cut]][:, None, :]
    for t in range(1, sizes[cut].max(initial=0)):
        on = np.flatnonzero(sizes[cut] > t)
        through[on] = (through[on] @ step) * local[start[cut[on]] + t][:, None, :]
        through[on] /= through[on].sum(axis=(1, 2), keepdims=True)
    matrix = dict(zip(cut.tolist(), through))
    for s in np.flatnonzero(follows).tolist():
        before[s] = _scaled(before[s - 1] @ matrix[s - 1] @ step)
    for s in np.flatnonzero(follows)[::-1].tolist():
        after[s - 1] = _scaled(step @ (matrix[s] @ after[s]))
    return before, after


def run_passes(scores: np.ndarray, lengths: np.ndarray, switch: np.ndarray) -> Passes:
    """A forward and a backward pass over sequences that ``scores`` holds one after the other.

    All sequences advance together, longest first, so that those still running
    are a prefix. Those of more than ``STRETCH`` words advance in pieces.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    step = np.exp(switch - switch.max())
    pieces = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), pieces)
    place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    sizes = np.minimum(lengths[text] - place * STRETCH, STRETCH)
    start = np.cumsum(sizes) - sizes
    before, after = _carried(local, step, start, sizes, text)
    order = np.argsort(-sizes, kind="stable")
    start, sizes, before, after = start[order], sizes[order], before[order], after[order]
    ahead, behind = np.empty_like(local), np.empty_like(local)
    behind[start + sizes - 1] = after
    running = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
    for t, n in enumerate(running):
        at = start[:n] + t
        ahead[at] = _scaled(local[at] * (ahead[at - 1] @ step if t else before[:n]))
    for t in range(len(running) - 1, 0, -1):
        at = start[:running[t]] + t
        behind[at - 1] = _scaled((local[at] * behind[at]) @ step.T)
    return Passes(local, step, ahead, behind)


def _word_lists(codes: np.ndarray, labels: np.ndarray, n_words: int, n_languages: int, least: int) -> np.ndarray:
    """For each distinct word the language that it is listed for, or -1."""
    counts = np.bincount(codes * n_languages + labels, minlength=n_words * n_languages).reshape(n_words, n_languages)
    return np.where((counts.max(axis=1) >= least) & (counts.max(axis=1) >= 0.9 * counts.sum(axis=1)),
                    counts.argmax(axis=1), -1)


def train_languages(docs: DataFrame, labels: DataFrame, most_rows: int = 4_000, most_words: int = 30,
                    rounds: int = 60, seed: int = 11) -> LanguageModel:
    """Fits the model on a stretch of text each of up to ``most_rows`` rows of ``labels`` (doc_id, lang).

    A stretch is up to ``most_words`` words with a letter, of up to 100
    characters each, from a place in the text that depends on its hash. White
    space need not separate words. Without any labelled word the model knows no language.
    """
    sample = labelled_sample(docs, labels, "lang", most_rows)
    told = F.filter(F.regexp_extract_all(F.lower("text"), F.lit(r"[^ \t-\r]+"), F.lit(0)), lambda x: F.rlike(x, F.lit(r"\p{L}")))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.size("words") - most_words, F.lit(0)) + 1).cast("int") + 1
    stretch = F.transform(F.slice("words", start, F.lit(most_words)), lambda x: F.substring(x, 1, 100))
    rows = (sample.withColumn("words", told).where(F.size("words") > 0)
            .select("label", F.array_join(stretch, " ").alias("line")).collect())
    if not rows:
        return LanguageModel([], np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros((0, 0)),
                             np.zeros((0, 0)))
    languages = sorted({r["label"] for r in rows})
    k = len(languages)
    # Two lines in a row make one sequence.
    rng = np.random.default_rng(seed)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    split = split_words(pa.array([r["line"] for r in rows], type=pa.string()))
    truth = np.array([languages.index(r["label"]) for r in rows])[split.text]
    lengths = np.add.reduceat(split.counts, np.arange(0, len(rows), 2))
    n_words = len(split.distinct)
    listed = _word_lists(split.codes, truth, n_words, k, least=3)
    lexicon = _whole_words(*word_grams(split.distinct, ORDERS), n_words)[listed >= 0]
    order = np.argsort(lexicon)
    lexicon, listed = lexicon[order], listed[listed >= 0][order]
    pairs = _features(split.distinct, lexicon, listed)
    weights, switch = np.zeros(((1 << FEATURE_BITS) + k, k)), np.zeros((k, k))
    seen_w, seen_s = np.full_like(weights, 1e-6), np.full_like(switch, 1e-6)
    inner = np.ones(len(truth), dtype=bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    second = np.flatnonzero(inner)
    real = np.bincount(truth[second - 1] * k + truth[second], minlength=k * k).reshape(k, k)
    target = np.eye(k)[truth]
    for _ in range(rounds):
        scores = _scores(pairs, n_words, weights)[split.codes]
        passes = run_passes(scores, lengths, switch)
        chances = passes.word_chances()
        gap = np.column_stack([np.bincount(split.codes, weights=g, minlength=n_words) for g in (target - chances).T])
        slope = np.column_stack([np.bincount(pairs[1], weights=g[pairs[0]], minlength=len(weights)) for g in gap.T])
        slope = slope / len(truth) - 1e-6 * weights
        turn = (real - passes.expected_steps(second)) / len(truth) - 1e-4 * switch
        seen_w += slope ** 2
        seen_s += turn ** 2
        weights += 0.3 * slope / np.sqrt(seen_w)
        switch += 0.3 * turn / np.sqrt(seen_s)
    return LanguageModel(languages, lexicon, listed, weights.astype(np.float32), switch)


def _tag(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language position (-1 for none) and score of each text."""
    split = split_words(pc.utf8_lower(texts))
    letters = pc.match_substring_regex(split.distinct, r"\pL").to_numpy(zero_copy_only=False).astype(bool)
    if not len(split.codes) or not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    scores = _scores(_features(split.distinct, model.lexicon, model.listed), len(split.distinct), model.weights)
    full = split.counts[split.counts > 0]
    chances = run_passes(scores[split.codes], full, model.switch).word_chances()
    told = letters[split.codes]
    sums = np.column_stack([np.bincount(split.text[told], weights=c[told], minlength=len(texts)) for c in chances.T])
    n = np.bincount(split.text[told], minlength=len(texts))
    best = sums.argmax(axis=1)
    alone = _scaled(np.exp(scores - scores.max(axis=1, keepdims=True)))[split.codes[told], best[split.text[told]]]
    return np.where(n > 0, best, -1), np.bincount(split.text[told], weights=alone, minlength=len(texts)) / np.maximum(n, 1)


def tag_words(text: str, model: LanguageModel) -> np.ndarray:
    """Chances of each word of a text over ``model.languages``."""
    split = split_words(pc.utf8_lower(pa.array([text])))
    scores = _scores(_features(split.distinct, model.lexicon, model.listed), len(split.distinct), model.weights)
    return run_passes(scores[split.codes], split.counts, model.switch).word_chances()


def tag_batches(batches: Iterable[pa.RecordBatch], model: LanguageModel, kept: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The columns ``kept`` of each batch, with the language and score of its ``WHOLE_TEXT``."""
    names = pa.array([*model.languages, UNKNOWN], type=pa.string())
    for step in steps(batches, text=WHOLE_TEXT, step_bytes=TAGGED_BYTES):
        at, score = _tag(step.column(WHOLE_TEXT), model)
        yield pa.RecordBatch.from_arrays(
            [*[step.column(c) for c in kept], names.take(pa.array(at % len(names))), pa.array(np.minimum(score, 1.0))],
            names=[*kept, "lang_pred", "score"])


def tag_documents(docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with its columns (or those in ``keep``), and lang_pred and score from 0 to 1 for every whole text.

    The score is the mean chance of that language over the words with a
    letter, each taken alone. Neighbours would make words of an unknown
    language agree on one. A text that is null or has no letter gets ``und`` and 0, and so
    does every text if the model knows no language. Equal sums go to the first
    language by name. Repeated rows are tagged each. Columns of ``docs`` with
    the names of the two results are replaced.
    """
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]

    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(*kept, F.col("text").alias(WHOLE_TEXT)).mapInArrow(
        lambda batches: tag_batches(batches, model, kept), schema)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row's whole text, as ``tag_documents`` tells it: doc_id, lang_pred, score."""
    return tag_documents(docs, model, keep=["doc_id"])
