"""Near-duplicate classes by an exact Jaccard join on word n-grams.

Two sets as similar as asked for share a token among the first few of each, in
whatever order all tokens are put, as long as it is one order for all texts.
So candidates come from the first tokens under one order. They are dropped
unless they share a first token under a second order too, and only the rest
are compared in full. Both orders put common tokens last, by counts over the
whole corpus, so that a passage many documents quote makes no candidates. They
differ in how they shuffle tokens that are about as common.

A cheap test comes before that. Sets that differ in d tokens differ in at most
d of the parities of their token counts by hash cell, and the parities of a set
fit in 128 bytes.

Classes need no list of all pairs. First, all texts of a token are compared
with one of them only, which settles groups of copies however large they are.
Then texts that share a token but are still in different classes are compared
with each other. Where many texts share a token, the task that compares them
returns only the links that join two classes, fewer than it has texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.components import connected_components
from carepulse.llm.exact_copies import drop_unkept
from carepulse.llm.words import split_words, steps
from carepulse.session import work_folder, written

#: Cells of the table of token counts, which has this size for any corpus.
COUNT_BITS = 21
#: The filter that tells which texts are candidates has two to this number of bits.
FILTER_BITS = 23

#: Parities kept per set, 64 to a number.
PARITIES = 1024
#: Text that one step cuts into tokens, in bytes.
STEP = 1 << 20
#: Most texts of a token that are paired by a join, and texts and tokens in a block of a commoner one.
JOINED, BLOCK, BLOCK_TOKENS = 20, 2000, 2_000_000

ORDERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _mix(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A one-to-one shuffle of 64-bit numbers, another one for each odd factor."""
    x = (x ^ (x >> np.uint64(32))) * factor
    x = (x ^ (x >> np.uint64(29))) * factor
    return x ^ (x >> np.uint64(32))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``width`` words, A-Z in lower case, repeats included.

    A text with fewer words has one run, all of its words.
    """
    words = split_words(pc.ascii_lower(texts))
    if not len(words.codes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    own = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)[words.codes]
    left = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(len(own))
    long = words.counts[words.text] >= width
    first = np.append(True, words.text[1:] != words.text[:-1])
    at = np.flatnonzero(np.where(long, left >= width, first))
    n = np.minimum(left[at], width)
    run = n.astype(np.uint64)
    for k in range(width):
        more = n > k
        run[more] = _mix(run[more] * np.uint64(0x100000001B3) + own[at[more] + k], ORDERS[0])
    return words.text[at], run


def _merged(tables: DataFrame, merge: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """One table out of the one that each task made, in two steps with a shuffle before each.

    A task holds the merged table and one other. None if there were no tasks.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cells in batch.column(0):
                more = np.frombuffer(cells.as_buffer(), dtype=kind)
                total = more.copy() if total is None else merge(total, more)
        if total is not None:
            yield pa.record_batch({"cells": pa.array([total.tobytes()], type=pa.binary())})

    several = max(8, int(tables.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    row = (tables.repartition(several).mapInArrow(fold, "cells binary")
           .repartition(1).mapInArrow(fold, "cells binary").first())
    return None if row is None else np.frombuffer(row["cells"], dtype=kind)


def common_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common the tokens of each cell are: 0 up to the mean, then more for each standard deviation.

    Every task counts its tokens by cell, and the tables are added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for step in steps(batches, step_bytes=STEP):
            _, run = shingle_hashes(step.column("text"), width)
            cells += np.bincount((run >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(cells))
        # One task's count stops at 255, which is common enough to tell.
        yield pa.record_batch({"cells": pa.array([np.minimum(cells, 255).astype(np.uint32).tobytes()])})

    counts = _merged(docs.select("text").mapInArrow(count, "cells binary"), np.add, np.uint32)
    if counts is None:
        return np.zeros(1 << COUNT_BITS, dtype=np.uint8)
    # Cells differ by chance alone. Far above that, a level is a doubling.
    over = (counts - counts.mean()) / (math.sqrt(counts.mean()) + 1)
    return np.where(over > 4, 3 + np.log2(np.maximum(over, 1)), np.ceil(np.maximum(over, 0))).astype(np.uint8)


def _prefix(text: np.ndarray, run: np.ndarray, level: np.ndarray, factor: np.uint64, keep: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """The first ``keep[text]`` tokens of each text in one order, with list borders."""
    order = np.lexsort((_mix(run, factor), text * 256 + level))
    text, run = text[order], run[order]
    sizes = np.bincount(text, minlength=len(keep))
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return run[place < keep[text]], np.append(0, np.cumsum(keep))


def first_tokens(docs: DataFrame, width: int, percent: int, levels: np.ndarray, extra: Sequence[str] = ()) -> DataFrame:
    """Per row: doc_id, size, digest and parities of its token set, and its first tokens in both orders.

    The string columns in ``extra`` are passed on.

    Of n tokens, n - ceil(n * percent / 100) + 1 are enough for a set that
    similar to share one.
    """

    def cut_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, step_bytes=STEP):
            text, run = _distinct(*shingle_hashes(step.column("text"), width))
            n = np.bincount(text, minlength=step.num_rows)
            keep = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
            level = levels[(run >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            lists = []
            # The second order only rules pairs out, and half of a hash is enough for that.
            for factor, kind in zip(ORDERS, (np.int64, np.int32)):
                tokens, ends = _prefix(text, run, level, factor, keep)
                lists.append(pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(tokens.astype(kind))))
            yield pa.record_batch({"doc_id": step.column("doc_id"), "n": n.astype(np.int64),
                                   "digest": _digests(run, n),
                                   "parities": _parities(text, run, step.num_rows),
                                   "first": lists[0], "second": lists[1], **{c: step.column(c) for c in extra}})

    return docs.select("doc_id", "text", *extra).mapInArrow(
        cut_sets, ", ".join(["doc_id long, n long, digest long, parities array<long>, first array<long>, "
                             "second array<int>", *[f"{c} string" for c in extra]]))


def _digests(run: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One number per token set, from ``n`` tokens each."""
    summed = np.add.reduceat(np.append(_mix(run, ORDERS[1]), np.uint64(0)), np.cumsum(n) - n)
    return np.where(n > 0, summed, np.uint64(0)).view(np.int64)


def _parities(text: np.ndarray, run: np.ndarray, n_texts: int) -> pa.Array:
    """Per text, whether each of ``PARITIES`` hash cells holds an odd number of its tokens."""
    cell = (_mix(run, ORDERS[1]) >> np.uint64(20)).astype(np.int64) % PARITIES
    odd = (np.bincount(text * PARITIES + cell, minlength=n_texts * PARITIES) & 1).astype(np.uint8)
    packed = np.packbits(odd).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n_texts + 1) * (PARITIES // 64), type=pa.int32()), pa.array(packed))


def _distinct(text: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct tokens."""
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.append(True, (text[1:] != text[:-1]) | (run[1:] != run[:-1]))[:len(text)]
    return text[new], run[new]


def _id_cells(ids: pa.Array) -> np.ndarray:
    """The cell of the candidate filter for each id."""
    return (_mix(pc.fill_null(ids, -1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), ORDERS[0])
            >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """One bit per cell: whether an id of that cell is in any column of ``ids``. Its size is fixed."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            for column in batch.columns:
                found[_id_cells(column)] = True
        yield pa.record_batch({"cells": pa.array([np.packbits(found).tobytes()])})

    bits = _merged(ids.mapInArrow(mark, "cells binary"), np.bitwise_or, np.uint8)
    return np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8) if bits is None else bits


def _token_sets(docs: DataFrame, width: int, wanted: np.ndarray) -> DataFrame:
    """Full token sets of the texts that pass the filter: id, digest, tokens."""

    def cut_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = _id_cells(batch.column("doc_id"))
            chosen = batch.filter(pa.array((wanted[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)))
            for step in steps([chosen], step_bytes=STEP):
                text, run = _distinct(*shingle_hashes(step.column("text"), width))
                n = np.bincount(text, minlength=step.num_rows)
                yield pa.record_batch({
                    "id": step.column("doc_id"), "digest": _digests(run, n),
                    "tokens": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), type=pa.int32()),
                                                       pa.array(run.view(np.int64)))})

    return docs.select("doc_id", "text").mapInArrow(cut_sets, "id long, digest long, tokens array<long>")


def _linked(pairs: DataFrame, rows: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of rows whose token sets are similar enough."""

    def side(name: str, *columns: str) -> DataFrame:
        return rows.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    apart = F.aggregate(F.zip_with("a_parities", "b_parities", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                        lambda total, x: total + x)
    # With d tokens in one set only, the similarity is at most (a_n + b_n - d) / (a_n + b_n + d).
    alike = (100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))
    told = ("doc_id", "n", "digest")
    near = (pairs.join(side("a", *told, "parities"), "a").join(side("b", *told, "parities"), "b").where(alike)
            .drop("a_parities", "b_parities"))
    close = (near.join(side("a", "second"), "a").join(side("b", "second"), "b")
             .where(F.arrays_overlap("a_second", "b_second"))
             .select("a", "b", F.col("a_doc_id").alias("a_id"), F.col("b_doc_id").alias("b_id"), "a_n", "b_n",
                     "a_digest", "b_digest").checkpoint())
    sets = _token_sets(docs, width, _id_filter(close.select("a_id", "b_id")))
    one = sets.select(F.col("id").alias("i"), F.col("digest").alias("a_digest"), F.col("tokens").alias("a_tokens"))
    other = sets.select(F.col("id").alias("j"), F.col("digest").alias("b_digest"), F.col("tokens").alias("b_tokens"))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    compared = (close.join(one, ["a_digest"]).where(F.col("a_id").eqNullSafe(F.col("i")))
                .join(other, ["b_digest"]).where(F.col("b_id").eqNullSafe(F.col("j")))
                .withColumn("shared", shared)
                .where(100 * F.col("shared") >= percent * (F.col("a_n") + F.col("b_n") - F.col("shared"))))
    return compared.select("a", "b").distinct().checkpoint()


def _few_pairs(tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts of different classes that share a rare token and are similar in size."""
    few = tokens.where(F.col("size") <= JOINED)
    a, b = (few.select("token", *[F.col(c).alias(f"{name}_{c}") for c in ("node", "n", "root")]) for name in "ab")
    return (a.join(b, "token").where("a_node < b_node AND a_root <> b_root")
            .where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())


def _joining_links(tokens: DataFrame, rows: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between classes, enough to join all texts that share a common token and are similar.

    Tokens of much the same texts mostly have the same first text in a random
    order. Texts meet once per such text, their hub, and not once per token. A
    hub's texts are cut into blocks, and one task compares two blocks by their full token sets.
    """
    met = (tokens.where(F.col("size") > JOINED).select("hub", "node", "root").distinct()
           .join(rows.select("node", "doc_id", "n", "digest"), "node").checkpoint())
    sets = (_token_sets(docs, width, _id_filter(met.select("doc_id")))
            .groupBy("id", "digest").agg(F.first("tokens").alias("tokens")))
    sizes = met.groupBy("hub").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n") / BLOCK_TOKENS)).alias("blocks"))
    dealt = (met.join(sizes, "hub").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .join(sets.withColumnRenamed("digest", "set_digest"),
                   (F.col("digest") == F.col("set_digest")) & F.col("doc_id").eqNullSafe(F.col("id")))
             .select("hub", "node", "root", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "tokens"))

    def compare(group: pa.Table) -> pa.Table:
        node, root, block = (group.column(c).to_numpy() for c in ("node", "root", "own"))
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        sets = group.column("tokens").combine_chunks()
        run, ends = sets.flatten().to_numpy().view(np.uint64), np.append(0, np.cumsum(sets.value_lengths().to_numpy()))
        n = np.diff(ends)
        bits = np.stack(_parities(np.repeat(np.arange(len(n)), n), run, len(n)).to_numpy(zero_copy_only=False)).view(np.uint64)
        others = np.flatnonzero(block == high)
        joined = []
        for i in np.flatnonzero(block == low):
            open_ones = others[root[others] != root[i]]
            apart = np.bitwise_count(bits[open_ones] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = open_ones[(100 + percent) * apart <= (100 - percent) * (n[open_ones] + n[i])]
            if not len(near):
                continue
            own = np.sort(run[ends[i]:ends[i + 1]])
            theirs = np.concatenate([run[ends[j]:ends[j + 1]] for j in near])
            hit = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            shared = np.add.reduceat(hit, np.cumsum(n[near]) - n[near], dtype=np.int64)
            for j in near[100 * shared >= percent * (n[near] + n[i] - shared)]:
                if root[j] != root[i]:
                    joined.append((min(node[i], node[j]), max(node[i], node[j])))
                    root = np.where(root == root[j], root[i], root)
        return pa.table({"a": pa.array([a for a, _ in joined], type=pa.int64()), "b": pa.array([b for _, b in joined], type=pa.int64())})

    return dealt.groupBy("hub", "low", "high").applyInArrow(compare, "a long, b long").checkpoint()


def _classes(docs: DataFrame, width: int, percent: int, extra: Sequence[str] = ()) -> DataFrame:
    """Every row as a node with the smallest node of its class: doc_id, n, node, root, and ``extra``."""
    work_folder(docs.sparkSession)
    rows = (first_tokens(docs, width, percent, common_levels(docs, width), extra)
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    alike = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    # Equal sets link at once, and only one text of each goes on.
    shape = ["n", "digest", F.xxhash64("parities").alias("check")]
    kinds = rows.where("n > 0").select("node", *shape)
    links = (kinds.join(kinds.groupBy("n", "digest", "check").agg(F.min("node").alias("a")), ["n", "digest", "check"])
             .where("node <> a").select("a", F.col("node").alias("b")).checkpoint())
    tokens = (rows.select("first", "node", "n").join(links.select(F.col("b").alias("node")), "node", "left_anti")
              .select(F.explode("first").alias("token"), "node", "n")
              # Dealt once, for both the grouping and the join below. Most tokens are in one text, so grouping them first saves nothing.
              .repartition("token"))
    # One text of each token, its hub, is compared with the others. A token of one text has no pairs.
    place = F.xxhash64("node")
    hubs = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.min_by("node", place).alias("hub"), F.min_by("n", place).alias("hub_n"))
            .where("size > 1"))
    tokens = written(tokens.join(hubs, "token"), "shared-tokens")
    stars = (tokens.where("node <> hub")
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"), F.col("hub_n").alias("a_n"), F.col("n").alias("b_n"))
             .where(alike).select("a", "b").distinct())
    links = links.unionByName(_linked(stars, rows, docs, width, percent)).checkpoint()
    classed = tokens.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = classed.groupBy("token").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed").select("token")
    left = classed.join(mixed, "token", "left_semi").select("token", "node", "n", "root", "size", "hub").checkpoint()
    final = connected_components(links.unionByName(_linked(_few_pairs(left, percent), rows, docs, width, percent))
                                 .unionByName(_joining_links(left, rows, docs, width, percent)))
    return (rows.select("doc_id", "n", "node", *extra).join(final, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every row with the class of texts it is linked to, directly or over others.

    Two texts link if their sets of ``width``-word runs have a Jaccard
    similarity of ``percent`` / 100 or more. A text with fewer words has one
    run, and a text without words links with nothing. A class is named by its
    smallest doc_id, so a null id names one only if all others are null.
    Repeated rows link like copies. Extra columns are ignored.

    Returns doc_id, n_shingles, component_id.
    """
    named = _classes(docs, width, percent)
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (named.join(names, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns and one row of each class that ``near_copies`` finds.

    The row with the smallest doc_id stays, a null id only if all others are
    null. Of different texts with that id, the one with the smallest digest stays.
    """
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    keyed = docs.select("doc_id", "text", sha.alias("text_sha256"))
    rows = _classes(keyed, width, percent, ["text_sha256"]).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256", "node"))["node"]
    groups = rows.groupBy("root").agg(first.alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return drop_unkept(docs, rows.join(groups, "root").withColumn("kept", F.col("node") == F.col("first")))
