"""Bounded samples of labelled documents for training, and the hash that sets test documents apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import work_folder


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from 0, by the CRC-32 of its id as text. A null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of up to ``most`` labelled documents as (text, label), chosen by id hash.

    Labels share the sample by how common they are, but each of k labels gets
    the k-th part of a quarter of it, if it has that many documents. So rare
    ones are learned too. An id counts once, with its smallest label and text,
    however many rows have it, and rows without a label are left out.

    Only the chosen ids are joined with the documents, and their number bounds
    what is broadcast. The sample is written to the shared folder, since
    training reads it more than once.
    """
    work_folder(docs.sparkSession)
    ids = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
           .groupBy(F.col("doc_id").alias("id")).agg(F.min(F.col(label).cast("string")).alias("label")))
    counts = ids.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("labels")).first()
    if not total["labels"]:
        return docs.sparkSession.createDataFrame([], "text string, label string")
    share = F.greatest(F.col("n") / total["rows"], F.lit(0.25 / total["labels"]))
    shares = counts.withColumn("share", share)
    if total["labels"] <= 10_000:  # so that a common label's ids aren't shuffled to one task
        shares = F.broadcast(shares)
    # The hash first leaves about twice as many of each label as it needs, so that few rows are ordered.
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    near = (ids.join(shares, "label").withColumn("place", place)
            .where(F.col("place") * F.col("n") <= 2 * most * F.col("share") + 20))
    nth = F.row_number().over(Window.partitionBy("label").orderBy("place", "id"))
    chosen = near.withColumn("turn", nth / F.col("share")).orderBy("turn", "label").limit(most).select("id", "label")
    return (docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
            .select("text", "label").checkpoint())
