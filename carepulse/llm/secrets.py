"""Finds credentials in texts: by pattern, and by formats learned from what the patterns find.

Patterns see a credential only behind a telling word, or in two known formats.
Their finds are the labelled examples of an automaton per kind, and other long
runs of the same characters (words, numbers, addresses) are those of one more.
Every such run in the corpus is then scored by all automata. One that is likelier
a credential than not is reported too.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.automata import Automaton, learn_automaton, log_likelihoods
from carepulse.llm.words import steps
from carepulse.session import work_folder

#: Kinds of finds: a value assigned to a telling name, an access key, a hexadecimal key, and a learned format.
KINDS = ("assign", "access", "hex", "format")
FORMAT = KINDS.index("format")
NAMES = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: The runs that are scored. Access and hexadecimal keys lie within such runs.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

SCANNED = "doc_id long, kinds array<int>, starts array<int>, ends array<int>, values array<string>"
SPANS = "doc_id long, spans array<struct<start: int, end: int, kind: string>>"


class FormatModel(NamedTuple):
    credentials: list[Automaton]  # one per kind of labelled credentials
    other: Automaton | None
    prior: float  # log odds of a credential among all runs


def scan_text(text: str) -> list[tuple[int, int, int, str]]:
    """Finds of the patterns in a text, and the runs that they leave, as (kind, start, end, value)."""
    lower = text.lower()
    found = []
    if any(name in lower for name in NAMES):
        found = [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [(m.start(), m[0]) for m in RUN.finditer(text)]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(kind, at + m.start(), at + m.end(), m[0]) for at, run in runs for m in pattern.finditer(run)]
    # Both are in order of place, and few texts have a find at all.
    taken = sorted((start, end) for _, start, end, _ in found)
    next_taken = 0
    for at, run in runs:
        while next_taken < len(taken) and taken[next_taken][1] <= at:
            next_taken += 1
        if next_taken == len(taken) or taken[next_taken][0] >= at + len(run):
            found.append((FORMAT, at, at + len(run), run))
    return found


def scan(docs: DataFrame) -> DataFrame:
    """Each row's finds and other runs as lists, written to the shared folder, so that texts are read once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            found = [scan_text(text) for text in step.column("text").to_pylist()]
            ends = pa.array(np.cumsum([0, *map(len, found)]), type=pa.int32())
            columns = zip(*(f for each in found for f in each)) if any(found) else [()] * 4
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.string()]
            lists = [pa.ListArray.from_arrays(ends, pa.array(c, type=k)) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), *lists],
                                             names=["doc_id", "kinds", "starts", "ends", "values"])

    path = f"{work_folder(docs.sparkSession)}/runs-{uuid.uuid4().hex}"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, SCANNED).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def learn_formats(scanned: DataFrame, most: int = 3_000, longest: int = 200) -> FormatModel:
    """Automata from up to ``most`` distinct values of each kind, chosen by hash, of up to ``longest`` characters.

    How common credentials are is counted over all runs.
    """
    work_folder(scanned.sparkSession)
    runs = (scanned.select(F.explode(F.arrays_zip("kinds", "values")).alias("run")).select("run.kinds", "run.values")
            .groupBy("kinds", "values").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    counts = {r["kinds"]: r["n"] for r in runs.groupBy("kinds").agg(F.sum("n").alias("n")).collect()}
    examples = {k: [r["values"] for r in runs.where((F.col("kinds") == k) & (F.length("values") <= longest))
                    .orderBy(F.xxhash64("values"), "values").limit(most).select("values").collect()] for k in counts}
    learned = {k: learn_automaton(values) for k, values in examples.items() if values}
    other = learned.pop(FORMAT, None)
    told = sum(n for k, n in counts.items() if k != FORMAT)
    return FormatModel(list(learned.values()), other, float(np.log((told + 1) / (counts.get(FORMAT, 0) + 1))))


def credential_odds(runs: pa.Array, model: FormatModel) -> np.ndarray:
    """Log odds that each run is a credential, by its likeliest format."""
    if not model.credentials or model.other is None:
        return np.full(len(runs), -np.inf)
    best = np.max([log_likelihoods(runs, automaton) for automaton in model.credentials], axis=0)
    return best - log_likelihoods(runs, model.other) + model.prior


def find_secrets(docs: DataFrame, most: int = 3_000) -> DataFrame:
    """Credentials in every row of ``docs`` (doc_id, text): doc_id, spans.

    A span has its start, its end (exclusive, both in characters) and a kind
    of ``KINDS``. Spans come by start, then by kind. Learned formats add spans
    and never take one away. They need examples of credentials, so without any
    only the patterns count. A null or empty text has no spans. Repeated rows
    are searched each, and extra columns are ignored. See ``learn_formats`` for
    ``most``.
    """
    scanned = scan(docs)
    model = learn_formats(scanned, most)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(KINDS)
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("kinds").offsets.to_numpy()))
            kind, start, end = (batch.column(c).flatten().to_numpy() for c in ("kinds", "starts", "ends"))
            values = batch.column("values").flatten().filter(pa.array(kind == FORMAT)).dictionary_encode()
            keep = kind != FORMAT
            keep[~keep] = (credential_odds(values.dictionary, model) > 0)[values.indices.to_numpy()]
            order = np.flatnonzero(keep)[np.lexsort((kind[keep], start[keep], row[keep]))]
            spans = pa.StructArray.from_arrays([pa.array(start[order]), pa.array(end[order]), names.take(pa.array(kind[order]))],
                                               names=["start", "end", "kind"])
            ends = np.append(0, np.cumsum(np.bincount(row[order], minlength=batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), spans)],
                names=["doc_id", "spans"])

    return scanned.mapInArrow(score, SPANS)
