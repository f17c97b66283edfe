"""Exact deduplication of an incoming batch against an immutable snapshot.

The snapshot's text digests are cut into buckets, and every bucket gets a
static binary-fuse filter of about nine bits per digest. Digests of the
incoming batch probe the filter of their bucket. Most new texts end there.
The few positives join the snapshot's exact digest table, and the texts of the
matched pairs are compared byte by byte. Copies inside the incoming batch are
grouped on their own before that, so a text sent a million times probes once.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import work_folder

#: Digests that share one filter. A filter is built and probed inside one task.
DIGESTS_PER_FILTER = 16_384

FILTER_SCHEMA = "bucket long, seed long, segment_length long, segment_count long, fingerprints binary"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


# ------------------------------------------------------ the binary-fuse filter ---

def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finaliser: spreads key + seed over all bits."""
    x = keys + np.uint64(seed) * _GOLDEN
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(mixed: np.ndarray, length: int, count: int) -> np.ndarray:
    """Three slots per key, one in each of three consecutive segments."""
    first = ((mixed >> np.uint64(32)) * np.uint64(length * count)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((mixed >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * length)) ^ (mixed & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(40))).astype(np.uint8)


def build_fuse_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Filter over distinct 64-bit keys: (seed, segment length, segment count, fingerprints).

    Keys are peeled in rounds. A slot that only one key uses settles that key,
    and removing it frees more slots. The rare seed that leaves a knot is
    replaced by the next one.
    """
    keys = np.unique(np.asarray(keys, dtype=np.uint64))
    n = max(len(keys), 2)
    length = 1 << max(2, int(np.floor(np.log(n) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    count = max(1, int(np.ceil(n * factor / length)) - 2) + (n < 100)
    size = (count + 2) * length
    seed = 0
    while True:
        seed += 1
        mixed = _mix(keys, seed)
        slots = _slots(mixed, length, count)
        used = np.bincount(slots.ravel(), minlength=size)
        owner = np.bincount(slots.ravel(), weights=np.tile(np.arange(len(keys)), 3), minlength=size)
        rounds, left = [], len(keys)
        while left:
            free = np.flatnonzero(used == 1)
            if not len(free):
                break
            settled, at = np.unique(owner[free].astype(np.int64), return_index=True)
            rounds.append((settled, free[at]))
            gone = slots[:, settled].ravel()
            used -= np.bincount(gone, minlength=size)
            owner -= np.bincount(gone, weights=np.tile(settled, 3), minlength=size)
            left -= len(settled)
        if not left:
            break
    prints, own = np.zeros(size, dtype=np.uint8), _fingerprints(mixed)
    for settled, slot in reversed(rounds):
        a, b, c = slots[:, settled]
        prints[slot] = 0
        prints[slot] = own[settled] ^ prints[a] ^ prints[b] ^ prints[c]
    return seed, length, count, prints.tobytes()


def probe_fuse_filter(keys: np.ndarray, seed: int, length: int, count: int, fingerprints: bytes) -> np.ndarray:
    """True for every key of the filter, and for about 1 in 256 others."""
    mixed = _mix(np.asarray(keys, dtype=np.uint64), seed)
    a, b, c = _slots(mixed, length, count)
    prints = np.frombuffer(fingerprints, dtype=np.uint8)
    return (prints[a] ^ prints[b] ^ prints[c]) == _fingerprints(mixed)


# ------------------------------------------------------------------- Spark jobs ---

def _key(digests: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), dtype=">u8").astype(np.uint64)


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets))


def snapshot_filters(index: DataFrame, buckets: int) -> DataFrame:
    """One static filter per bucket of the snapshot's distinct digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(rows["bucket"].iloc[0], *build_fuse_filter(_key(rows["digest"])))],
                            columns=["bucket", "seed", "segment_length", "segment_count", "fingerprints"])

    return (index.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest")
            .groupBy("bucket").applyInPandas(build, FILTER_SCHEMA))


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digests that the snapshot may hold."""

    def probe(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or held.empty:
            return rows[["digest"]].iloc[:0]
        f = held.iloc[0]
        hit = probe_fuse_filter(_key(rows["digest"]), int(f["seed"]), int(f["segment_length"]),
                                int(f["segment_count"]), f["fingerprints"])
        return rows.loc[hit, ["digest"]]

    keyed = incoming.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest")
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(probe, "digest binary")


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("size"))


def _same_bytes(docs: DataFrame, pairs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Digests of the matched pairs whose two texts are equal byte by byte."""
    wanted = pairs.select("digest", F.explode(F.array("keep.id", "old_keep.id")).alias("id")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (texts.join(wanted, texts["id"].eqNullSafe(wanted["id"]))
            .where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
            .groupBy("digest").agg((F.min("text") == F.max("text")).alias("equal"))
            .where("equal").select("digest"))


def exact_copies(docs: DataFrame, in_snapshot: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the row that stays among those of equal text.

    ``in_snapshot`` tells which rows the immutable snapshot holds. The others
    are the incoming batch. Of equal texts the row with the largest id stays.
    Among repeated rows with that id, one stays. A null text counts as empty,
    and a null id ranks below all others. An empty table gives no rows. Extra
    columns are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    spark = docs.sparkSession
    work_folder(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The row number tells repeated rows apart. The checkpoint fixes it, and no later step reads the texts again
    # except those of matched pairs.
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.coalesce(in_snapshot, F.lit(False)).alias("old"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    index, incoming = _groups(rows.where("old")), _groups(rows.where("NOT old"))
    buckets = 1 + rows.count() // DIGESTS_PER_FILTER
    maybe = screen(incoming, snapshot_filters(index, buckets), buckets)
    pairs = (incoming.join(maybe, "digest", "left_semi")
             .join(index.select("digest", F.col("keep").alias("old_keep"), F.col("size").alias("old_size")), "digest")
             .checkpoint())
    merged = (pairs.join(_same_bytes(docs, pairs, id_col, text_col), "digest", "left_semi")
              .select("digest", F.greatest("keep", "old_keep").alias("all_keep"),
                      (F.col("size") + F.col("old_size")).alias("all_size")))
    # A text that occurs once on its side and not on the other needs no entry.
    sides = index.withColumn("old", F.lit(True)).unionByName(incoming.withColumn("old", F.lit(False)))
    decided = (sides.join(merged, "digest", "left")
               .select("digest", "old", F.coalesce("all_keep", "keep").alias("keep"),
                       F.coalesce("all_size", "size").alias("size")).where("size > 1"))
    return (rows.join(decided, ["digest", "old"], "left")
            .select(F.col("id").alias("doc_id"),
                    F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("size").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, in_snapshot: Column, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, less the rows whose text another row keeps.

    Ids decide, so that only ids and digests are shuffled against the texts.
    Where repeated rows share id and text, one of them stays.
    """
    found = exact_copies(docs, in_snapshot, id_col, text_col)
    # Only ids of groups can name a row to drop.
    return drop_unkept(docs, found.where("group_size > 1"), id_col, text_col)


def drop_unkept(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less the rows that ``found`` (doc_id, text_sha256, kept) names and doesn't keep.

    Id and text name a row together, so null and repeated ids are safe. Where
    repeated rows share both and one of them is kept, one stays.
    """
    # ``again`` marks kept ids that several rows share. Spark knows the size of a written table, so it
    # doesn't shuffle the texts to join a small one.
    path = f"{work_folder(docs.sparkSession)}/copies-{uuid.uuid4().hex}"
    marks = (found.groupBy(F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_sha"))
             .agg(F.max("kept").alias("any_kept"), (F.count(F.lit(1)) > 1).alias("again")))
    marks.where("again OR NOT any_kept").write.parquet(path)
    marks = docs.sparkSession.read.parquet(path)
    # The rows travel as one column, so that no name of theirs can clash with the marks.
    rows = docs.select(F.struct(*docs.columns).alias("whole"), F.col(id_col).alias("id"),
                       F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha"))
    joined = rows.join(marks, F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("sha") == F.col("copy_sha")), "left")
    once = joined.where("any_kept IS NULL").select("whole.*")
    first = (joined.where("any_kept")
             .withColumn("nth", F.row_number().over(Window.partitionBy("copy_id", "copy_sha").orderBy("sha")))
             .where("nth = 1").select("whole.*"))
    return once.unionByName(first)
