"""RFM segments by k-means clustering instead of fixed cut points.

People are clustered on their three RFM scores with Spark ML's k-means
(k-means|| initialisation, distributed Lloyd iterations). Only the k cluster
centres come back to the driver. Segments are then numbered by the weighted
RFM score of their centre, 1 for the weakest and k for the strongest, so
segment numbers read like tiers.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.rfm import DEFAULT, PERSON, RfmParams
from bazaarlens.plans.output import checkpoint_root

SCORES = ["recency_score", "frequency_score", "monetary_score"]


def kmeans_segments(
    scored: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 300, params: RfmParams = DEFAULT
) -> DataFrame:
    """One row per scored person with their scores and a k-means ``segment`` 1..k.

    A NULL score (a person whose spend is unknown) is clustered as 0 and stays
    NULL in the result. Without scored people the result is empty. Raises RuntimeError if the centres still move after
    ``max_iter`` steps. The
    feature table is checkpointed once (under the session's checkpoint
    folder): k-means passes over it many times, and the RFM plan behind it
    should run only once.
    """
    checkpoint_root(scored.sparkSession)
    filled = {f"_{c}": F.coalesce(F.col(c), F.lit(0.0)) for c in SCORES}
    features = scored.select(PERSON, *SCORES).withColumns(filled)
    assembled = (
        VectorAssembler(inputCols=list(filled), outputCol="_features").transform(features).checkpoint(eager=True)
    )
    if assembled.isEmpty():
        return assembled.select(PERSON, *SCORES, F.lit(None).cast("int").alias("segment"))
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_cluster"
    ).fit(assembled)
    if model.hasSummary and model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge within {max_iter} steps")
    weights = (params.recency_weight, params.frequency_weight, params.monetary_weight)
    strength = [sum(w * x for w, x in zip(weights, centre)) for centre in model.clusterCenters()]
    order = sorted(range(len(strength)), key=lambda i: (strength[i], i))
    rank_of = {cluster: rank + 1 for rank, cluster in enumerate(order)}
    lookup = F.create_map(*[x for c, r in rank_of.items() for x in (F.lit(c), F.lit(r))])
    return model.transform(assembled).select(
        PERSON, *SCORES, F.element_at(lookup, F.col("_cluster")).cast("int").alias("segment")
    )
