"""Patient value clusters with Spark ML.

Patients are described by visits, bed days and net revenue (from the
lifetime-value table), standardised, and clustered with k-means for a range
of cluster counts. The count with the best silhouette (Spark's distributed
squared-Euclidean silhouette) is kept, and the scaled features are projected
on two principal components for a scatter plot. Fitting and scoring run on
the executors over every patient.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("admissions", "bed_days", "net")


def patient_value_clusters(patient_values: DataFrame, k_values: tuple[int, ...] = (2, 3, 4, 5, 6),
                           seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Cluster patients and project them to two components.

    ``patient_values`` needs ``patient_id`` and the ``FEATURES`` columns
    (``patient_lifetime_value`` has them). Returns ``patient_id``, the
    features, ``cluster``, ``pc1``, ``pc2``, the chosen ``k`` and its
    ``silhouette``.
    """
    prepared = patient_values.select("patient_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="skip"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]).fit(prepared)
    scaled = scaling.transform(prepared)
    # k-means makes several passes per k: cut the lineage into the shared
    # checkpoint folder when there is one, instead of recomputing the inputs.
    if patient_values.sparkSession.sparkContext.getCheckpointDir() is not None:
        scaled = scaled.checkpoint()
    else:
        scaled = scaled.persist()
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster", metricName="silhouette")
    best = None
    for k in k_values:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
        score = evaluator.evaluate(model.transform(scaled))
        if best is None or score > best[0]:
            best = (score, k, model)
    score, k, model = best
    clustered = model.transform(scaled)
    projected = PCA(k=2, inputCol="features", outputCol="components").fit(clustered).transform(clustered)
    parts = vector_to_array("components")
    return projected.select(
        "patient_id", *FEATURES, F.col("cluster").cast("long").alias("cluster"),
        parts[0].alias("pc1"), parts[1].alias("pc2"),
        F.lit(k).cast("long").alias("k"), F.lit(float(score)).alias("silhouette"))
