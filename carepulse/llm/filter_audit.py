"""What document filters remove in every order that they could run in.

Each text is tested once. Its failures become a bitmask, and documents are
counted per source and mask. A recursive query then extends every sequence of
filters by each filter it doesn't have yet. It reads only those counts, of
which a source has 32 at most, however many documents there are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import work_folder

#: The filters in the order of their bits. A document fails
#: A with under 50 words, B if under 65 of 100 words are distinct, C if over 5 of 100 characters are capitals A-Z,
#: D with any of # $ % & * |, and E if a document with a smaller id has the same text.
FILTERS = "ABCDE"

FILTER_ORDERS_SQL = f"""
WITH RECURSIVE sequences (part, sequence, applied, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{cells}}
  UNION ALL
  SELECT part, concat(sequence, substr('{FILTERS}', k + 1, 1)), applied | bit, step + 1,
    aggregate(cells, 0L, (sum, c) -> sum + if(c.mask & (applied | bit) = 0, c.docs, 0L)),
    aggregate(cells, 0L, (sum, c) -> sum + if(c.mask & bit <> 0 AND c.mask & applied = 0, c.docs, 0L)),
    aggregate(cells, 0L, (sum, c) -> sum + if(c.mask & bit <> 0 AND c.mask & applied <> 0, c.docs, 0L)),
    aggregate(cells, 0L, (sum, c) -> sum + if(c.mask = bit, c.docs, 0L)),
    aggregate(cells, 0L, (sum, c) -> sum + if(c.mask & bit <> 0 AND c.mask & applied = 0, c.good, 0L)),
    aggregate(cells, 0L, (sum, c) -> sum + if(c.mask & bit <> 0 AND c.mask & applied = 0, c.toxic, 0L))
  FROM (SELECT *, shiftleft(1, k) AS bit
        FROM (SELECT part, sequence, applied, step, cells,
                     explode(filter(sequence(0, {len(FILTERS) - 1}), k -> applied & shiftleft(1, k) = 0)) AS k
              FROM sequences JOIN {{cells}} USING (part) WHERE step < {len(FILTERS)}))
)
SELECT * FROM sequences WHERE step > 0 LIMIT ALL
"""


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in a new folder below the work folder."""
    path = f"{work_folder(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part, id and failed filters: part, doc_id, mask, docs, good, toxic.

    Texts are shuffled as digests only. No group of equal texts meets in one
    task: its smallest id comes from a partial aggregate, and is then looked up
    by digest and id together.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all("text", F.lit(r"[^ \t-\r]+"), F.lit(0))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    length = F.char_length("text")
    capitals = length - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))
    fails = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * length, F.rlike("text", F.lit(r"[#$%&*|]"))]
    mask = sum((fail.cast("int") * (1 << k) for k, fail in enumerate(fails)), F.lit(0))
    rows = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
            .withColumn("words", words)
            .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
            .groupBy("doc_id", "part", "digest", "mask").agg(F.count(F.lit(1)).alias("docs")))
    rows = _written(rows, "filter-failures")
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    later = F.col("first").isNull() & F.col("doc_id").isNotNull()
    copy = F.when(later, 1 << FILTERS.index("E")).otherwise(0)
    return (rows.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("part", "doc_id", F.col("mask").bitwiseOR(copy).alias("mask"), "docs",
                    *[(F.col("docs") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]))


def filter_orders(failures: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, from ``failure_masks``: one row per part, order and step.

    Columns are part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, and shapley: what the step's filter
    removes, summed over all orders. Parts without documents have no rows.
    """
    cells = (failures.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
             .groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")))
    spark = failures.sparkSession
    levels = _written(spark.sql(FILTER_ORDERS_SQL, cells=_written(cells, "filter-cells")), "filter-sequences")
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    orders = (levels.where(F.col("step") == len(FILTERS)).select("part", F.col("sequence").alias("filter_order"))
              .select("part", "filter_order", steps.alias("step"))
              .withColumn("sequence", F.expr("left(filter_order, step)")))
    # A sequence of k filters begins (5 - k)! of the orders.
    shares = (levels.groupBy("part", F.expr("right(sequence, 1)").alias("letter"))
              .agg(F.sum(F.col("removed") * F.factorial(len(FILTERS) - F.col("step"))).alias("shapley")))
    return (orders.join(levels.drop("applied", "step"), ["part", "sequence"])
            .withColumn("letter", F.expr("right(sequence, 1)")).join(shares, ["part", "letter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_orders`` of whole documents (doc_id, text, source) with labels (doc_id, quality, toxic).

    A null text counts as empty and a null source as the part ''. A document
    without an id is no copy, and makes no other one a copy. Repeated rows with
    the same id and text are not copies of each other, and each counts. Of
    several labels of an id, any 1 counts. Extra columns are ignored, and an
    empty table gives no rows.
    """
    return filter_orders(failure_masks(docs, labels))
