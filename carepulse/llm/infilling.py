"""Fill-in-the-middle transformation: part of the documents put their middle last.

A text is cut into units, a word with the white space before it each, and its
prefix, middle and suffix are written out in another order with a mark before
each. The pieces of a document travel as rows of some thousand units. One
shuffle brings them together by document, sorted by their place in the output,
and a running task streams them into digests or texts. So no task holds more
than a piece of a long document, unless a single text is asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.words import steps

#: The marks before prefix, middle and suffix.
PREFIX, MIDDLE, SUFFIX = MARKS = (b"<P>", b"<M>", b"<S>")
#: The order of the parts in each form of output. A plain text stays as it is.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Units in a piece.
UNITS = 1000

PIECES = ("row long, place int, piece binary, doc_id long, n long, form string, prefix_chars long, middle_chars long")

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def unit_ends(text: bytes) -> np.ndarray:
    """Byte positions where the units of a text end."""
    space = _SPACE[np.frombuffer(text, dtype=np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(text)) if len(space) and space[-1] else ends


def _length(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def _plan(text: bytes, ends: np.ndarray, draws: list[int], moved: int, suffix_first: int
          ) -> tuple[str, list[tuple[bytes, int, int]]]:
    """Form of a text's output, and its parts as (mark, first unit, end unit) in output order."""
    n = len(ends)
    if not text or draws[2] % 100 >= moved or any(mark in text for mark in MARKS):
        return "plain", [(b"", 0, n)]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, n)}
    return form, [(mark, *parts[mark]) for mark in FORMS[form]]


def output_pieces(docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> DataFrame:
    """The output of every row of ``docs`` (doc_id, text) in pieces, keyed by row and place.

    Of 100 documents about ``moved`` put their middle last, and of 100 of
    those ``suffix_first`` begin with the suffix. Empty texts and texts that
    hold a mark stay plain. The first piece of a row, place 0, is empty and
    carries doc_id, number of units, form, and the characters of prefix and
    middle. Marks are pieces of their own.

    A null text counts as empty, and a null id draws like an empty one.
    Repeated rows are transformed each, and extra columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            found: list[tuple] = []
            for row, doc_id, text in zip(*(step.column(c).to_pylist() for c in ("row", "doc_id")),
                                         step.column("text").cast(pa.binary()).to_pylist()):
                ends = unit_ends(text)
                form, parts = _plan(text, ends, _draws(seed, doc_id), moved, suffix_first)
                at = np.append(0, ends)
                chars = {mark: _length(text[at[a]:at[b]]) for mark, a, b in parts if mark in (PREFIX, MIDDLE)}
                found.append((row, 0, b"", doc_id, len(ends), form, chars.get(PREFIX), chars.get(MIDDLE)))
                pieces = [piece for mark, a, b in parts for piece in
                          (mark, *(text[at[k]:at[min(k + UNITS, b)]] for k in range(a, b, UNITS))) if piece]
                found.extend((row, place, piece, *[None] * 5) for place, piece in enumerate(pieces, 1))
            yield _batch(found, PIECES)

    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return keyed.mapInArrow(cut, PIECES)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch with a Spark schema of plain types."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, type=_ARROW[kind]) for column, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def in_output_order(pieces: DataFrame) -> DataFrame:
    """The pieces of each row in one partition, in order: the one shuffle, sorted as it is read."""
    return pieces.repartition("row").sortWithinPartitions("row", "place")


HEAD = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
TEXTS = f"{HEAD}, output string"
DIGESTS = f"{HEAD}, output_sha256 string, restored_sha256 string"
_SOURCE = f"row long, part int, place int, piece binary, {HEAD}, output_sha256 string"


def output_texts(docs: DataFrame, **options: int) -> DataFrame:
    """One row per row of ``docs`` with its whole output as text; see ``output_pieces`` for the options."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, pieces = None, []
        for batch in batches:
            done = []
            for _, place, piece, *own in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if head:
                        done.append((*head, b"".join(pieces).decode()))
                    head, pieces = own, []
                pieces.append(piece)
            yield _batch(done, TEXTS)
        if head:
            yield _batch([(*head, b"".join(pieces).decode())], TEXTS)

    return in_output_order(output_pieces(docs, **options)).mapInArrow(join, TEXTS)


def restore_order(ordered: DataFrame) -> DataFrame:
    """The pieces in the order of the original text, told from the marks in the output alone.

    Reads ``in_output_order``. Marks are dropped. The last piece of a row is
    empty and carries its first piece's columns and the digest of its output.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, head, part, digest = None, None, 0, hashlib.sha256()
        for batch in batches:
            found = []
            for at, place, piece, *own in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if head:
                        found.append((row, len(MARKS), 0, b"", *head, digest.hexdigest()))
                    row, head, part, digest = at, own, 0, hashlib.sha256()
                    continue
                digest.update(piece)
                if head[2] != "plain" and piece in MARKS:
                    part = MARKS.index(piece)
                else:
                    found.append((at, part, place, piece, *[None] * 6))
            yield _batch(found, _SOURCE)
        if head:
            yield _batch([(row, len(MARKS), 0, b"", *head, digest.hexdigest())], _SOURCE)

    # Rows stay in their partition, so sorting them again needs no shuffle.
    return ordered.mapInArrow(read, _SOURCE).sortWithinPartitions("row", "part", "place")


def output_digests(docs: DataFrame, **options: int) -> DataFrame:
    """Per row of ``docs``: its form and sizes, and digests of its output and of the text restored from that.

    Returns doc_id, n, form, prefix_chars, middle_chars (null if plain),
    output_sha256, restored_sha256. An empty table gives no rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = hashlib.sha256()
        for batch in batches:
            done = []
            for part, piece, own in zip(batch.column("part").to_pylist(), batch.column("piece").to_pylist(),
                                        zip(*(column.to_pylist() for column in batch.columns[4:]))):
                if part == len(MARKS):
                    done.append((*own, running.hexdigest()))
                    running = hashlib.sha256()
                else:
                    running.update(piece)
            yield _batch(done, DIGESTS)

    return restore_order(in_output_order(output_pieces(docs, **options))).mapInArrow(digest, DIGESTS)
