"""Byte-level BPE encoding through one table of the corpus's distinct words.

Texts are cut into pre-tokens, and one shuffle counts every distinct one. The
frequent ones, nearly all of what a corpus consists of, are encoded once each,
and their ids are joined back to every place where they occur. That table has
a bounded size, so it goes to every task and the texts are never shuffled. A
word too rare for it is encoded where it stands.

Decoding joins the token-byte table, one entry per rank.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.words import cut
from carepulse.session import work_folder

#: The published split pattern of the rank files, with white space as Unicode defines it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
         r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")

#: Most words in the shared table, and most characters in one of them. Together they bound its size.
TABLE_WORDS, TABLE_WORD_CHARS = 400_000, 48

#: Pre-tokens that one step assembles.
STEP_WORDS = 300_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base-64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _word_encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], pa.Array]:
    """Encodes words that are each one pre-token, whatever they contain."""
    whole = tiktoken.Encoding("pre_token", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    return lambda words: pa.array([whole.encode_ordinary(word) for word in words], type=pa.list_(pa.int32()))


def pre_tokens(text: Column) -> Column:
    """The pre-tokens of a text, in order. Together they are the whole text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))


def word_table(docs: DataFrame, ranks: dict[bytes, int], most_words: int = TABLE_WORDS) -> pa.Table:
    """The frequent words of the whole corpus with their ids, each encoded once: word, ids.

    Words go in by count, down to the lowest count at which all words still fit.
    """
    work_folder(docs.sparkSession)
    counts = (docs.select(F.explode(pre_tokens(F.col("text"))).alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"))
              .where((F.col("n") > 2) & (F.length("word") <= TABLE_WORD_CHARS)).checkpoint())
    # Counts above this bound are few enough to matter alike, so the histogram stays short.
    levels = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count(F.lit(1)).alias("words")).collect()
    least, total = 10_001, 0
    for level in sorted(levels, key=lambda r: -r["n"]):
        total += level["words"]
        if total > most_words:
            break
        least = level["n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = _word_encoder(ranks)
        for batch in batches:
            yield pa.record_batch({"word": batch.column("word"), "ids": encode_words(batch.column("word").to_pylist())})

    return (counts.where(F.col("n") >= least).select("word").mapInArrow(encode, "word string, ids array<int>")
            .toArrow().combine_chunks())


def _array(column: pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], type=kind)


def _borders(lists: pa.Array) -> np.ndarray:
    """Where each list begins and the last one ends, among the lists' values."""
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))


def decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes of each text from its ids, by joining the token-byte table ``tokens``."""
    pieces = tokens.take(ids.flatten())
    sizes = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False)))
    # The pieces lie one after the other already. Only the borders change from tokens to texts.
    borders = pa.py_buffer(sizes[_borders(ids)].astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, borders, pieces.buffers()[2]])


def token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The token-byte table: the bytes of each id."""
    return pa.array([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])], type=pa.binary())


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], most_words: int = TABLE_WORDS) -> DataFrame:
    """Token ids of every row's whole text, and the bytes they decode to: doc_id, ids, decoded.

    Special tokens are ordinary text. A null or empty text has no ids.
    Repeated rows are encoded each. Extra columns are ignored.
    """
    table = word_table(docs, ranks, most_words)
    known = _array(table.column("word"), pa.string())
    known_ids = _array(table.column("ids"), pa.list_(pa.int32()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words, tokens = _word_encoder(ranks), token_bytes(ranks)
        for batch in batches:
            lengths = pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False)
            for step in cut(batch, lengths, STEP_WORDS):
                words = step.column("words")
                coded = words.flatten().dictionary_encode()
                place = pc.index_in(coded.dictionary, value_set=known)
                rare = coded.dictionary.filter(pc.is_null(place))
                ids = pa.concat_arrays([known_ids, encode_words(rare.to_pylist())])
                at = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).copy()
                at[at < 0] = len(known) + np.arange(len(rare))
                # Ids of the step's distinct words, then of every word by position.
                found = ids.take(pa.array(at)).take(coded.indices)
                joined = pa.ListArray.from_arrays(pa.array(_borders(found)[_borders(words)], type=pa.int32()),
                                                  found.flatten())
                yield pa.record_batch({"doc_id": step.column("doc_id"), "ids": joined,
                                       "decoded": decode_ids(joined, tokens)})

    return (docs.select("doc_id", pre_tokens(F.col("text")).alias("words"))
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded binary"))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes that stored ids stand for: doc_id, decoded. Null ids decode to nothing."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks)
        for batch in batches:
            lengths = pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False)
            for step in cut(batch, lengths, STEP_WORDS):
                yield pa.record_batch({"doc_id": step.column("doc_id"), "decoded": decode_ids(step.column("ids"), tokens)})

    return (encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
            .mapInArrow(decode, "doc_id long, decoded binary"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Sizes and digests of encoded documents: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
