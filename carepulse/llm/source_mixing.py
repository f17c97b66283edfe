"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import work_folder

#: One word: a run of characters other than ASCII white space.
WORD = r"[^ \t-\r]+"

#: Tables of up to this many sources are broadcast. Longer ones are joined by shuffle.
BROADCAST_SOURCES = 50_000


def per_source_table(rows: DataFrame) -> DataFrame:
    """``rows``, one for each source, computed once and broadcast if they are few."""
    work_folder(rows.sparkSession)
    kept = rows.checkpoint()
    return F.broadcast(kept) if kept.count() <= BROADCAST_SOURCES else kept


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``size``.

    Sources, by code point with null last, weigh ``weights`` in turn and share
    the sum of all sizes. No target exceeds ``most`` times its source's size.
    What a capped source can't take goes to the others by weight. Ordered by
    cap per weight, the capped sources come first, so one pass finds them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                      (turn + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("size") * F.lit(float(most)))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = weighed.withColumn("capped", F.col("cap") * weight_left <= F.col("weight") * left)
    free = F.when(~F.col("capped"), F.col("weight"))
    per_weight = ((F.sum("size").over(everything)
                   - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0)))
                  / F.sum(free).over(everything))
    return (ranked.withColumn("target", F.when(F.col("capped"), F.col("cap"))
                              .otherwise(F.least("cap", F.col("weight") * per_weight)))
            .select("source", "size", "target"))


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the key and the seed alone."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mixing_plan(sized: DataFrame, weights: Sequence[float], most: float, seeds: int) -> DataFrame:
    """One row per source: size, target, whole repeats, chance of one more, and seed.

    Every document of a source gets ``floor(rate)`` copies plus one with the
    probability left over. Each of ``seeds`` hash seeds is such a draw, and
    the source takes the one whose total comes nearest its target. A source of
    few or very uneven documents would stray far from its target otherwise.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")), weights, most)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    rates = per_source_table(targets.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target",
                           F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance")))
    drawn = sized.join(rates, F.col("source").eqNullSafe(F.col("of")))
    totals = drawn.groupBy("of", "source_size", "target", "whole", "chance").agg(*[
        F.sum(F.when(_draw(F.col("key"), F.lit(s)) < F.col("chance"), F.col("size")).otherwise(F.lit(0))).alias(f"s{s}")
        for s in range(seeds)])
    miss = [F.struct(F.abs(F.col("whole") * F.col("source_size") + F.col(f"s{s}") - F.col("target")).alias("miss"),
                     F.lit(s).alias("seed")) for s in range(seeds)]
    return per_source_table(totals.select("of", "source_size", "target", "whole", "chance",
                                          F.array_min(F.array(*miss))["seed"].alias("seed")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seeds: int = 32,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, one row per row of ``docs``.

    A null source is a source of its own, the last one. Null and empty texts
    have size 0 and share their source's rate. Repeated rows with one id are
    drawn alike. If no text has a word, every target is 0. An empty table
    gives no rows. Reruns give the same copies.

    Returns doc_id, source, size, source_size, target, copies, taken.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"),
                        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"))
    plan = mixing_plan(sized, weights, most, seeds)
    more = (_draw(F.col("key"), F.col("seed")) < F.col("chance")).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("whole") + more)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seeds: int = 32,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it."""
    sized = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"))
    plan = mixing_plan(sized, weights, most, seeds)
    # The rows travel as one column, so that no name of theirs can clash with the plan.
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(source_col).alias("source"),
                       F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"))
    copies = F.col("whole") + (_draw(F.col("key"), F.col("seed")) < F.col("chance")).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("document", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select("document.*"))
