"""Words and character n-grams of many texts at once, for work inside Arrow batches.

A batch's texts are split in one call, and equal words get one number. What
depends on a word alone is then computed once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that one step works on, which bounds its memory. A longer text is a step of its own.
STEP_BYTES = 4 << 20

SPACE = 32


class Words(NamedTuple):
    """The words of some texts, in order."""

    distinct: pa.Array  # every distinct word
    codes: np.ndarray  # each word as its position in ``distinct``
    text: np.ndarray  # the text that each word is from
    counts: np.ndarray  # words per text


def cut(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose row sizes sum to about ``most``, with one row at least."""
    ends = np.cumsum(sizes.astype(np.int64))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def steps(batches: Iterable[pa.RecordBatch], text: str = "text",
          step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``step_bytes`` of text, with null texts as empty."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, text, pc.fill_null(batch.column(at), ""))
        # A row weighs something even if its text is empty.
        yield from cut(batch, pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False) + 256, step_bytes)


def split_words(texts: pa.Array) -> Words:
    """Splits texts at runs of ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(full).dictionary_encode()
    text = text[full.to_numpy(zero_copy_only=False)]
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), text,
                 np.bincount(text, minlength=len(texts)))


def word_grams(words: pa.Array, orders: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of each word, as (word, hash) pairs.

    A space stands before and after each word, so that beginnings and endings
    are n-grams of their own.
    """
    if not len(words):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    chars = np.frombuffer(f" {' '.join(words.to_pylist())} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    edge = chars == SPACE
    word = np.cumsum(edge) - 1
    rolled, whole = chars.astype(np.uint64) + np.uint64(1), np.ones(len(chars), dtype=bool)
    found_word, found_hash = [], []
    for n in range(2, max(orders) + 1):
        # The last character of the shorter n-gram is now an inner one, and must not be an edge.
        whole = whole[:-1] & (~edge[n - 2:-1] if n > 2 else True)
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + chars[n - 1:]
        if n in orders:
            at = np.flatnonzero(whole & (word[:len(whole)] < len(words)))
            hashed = (rolled[at] ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            found_word.append(word[at])
            found_hash.append(hashed ^ (hashed >> np.uint64(29)))
    return np.concatenate(found_word), np.concatenate(found_hash)
