"""Cluster filers into peer groups by their form type distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from docketlake.concurrency import map_concurrently
from docketlake.forms import (
    ANNUAL_REPORT,
    CURRENT_REPORT,
    OWNERSHIP_CHANGE,
    QUARTERLY_REPORT,
)
from docketlake.operators.quality import filter_filings_with_valid_cik
from docketlake.workspace import checkpoint

PROFILE_FORMS = (ANNUAL_REPORT, QUARTERLY_REPORT, CURRENT_REPORT, OWNERSHIP_CHANGE)


def build_filer_profiles(filings: DataFrame) -> DataFrame:
    """Return each filer's filing count and ``profile`` (share of each main form, plus other)."""
    form_type = col("form_type")
    conditions = [
        *(form_type == name for name in PROFILE_FORMS),
        ~form_type.isin(*PROFILE_FORMS),
    ]
    return (
        filter_filings_with_valid_cik(filings)
        .select("filer_id", "accession_number", form_type)
        .distinct()
        .groupBy("filer_id")
        .agg(
            count("*").alias("n_filings"),
            array(*(count_if(cond) / count("*") for cond in conditions)).alias(
                "profile"
            ),
        )
    )


def cluster_filers(
    filings: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Cluster filer profiles with k-means, using the lowest-cost model of ``n_init`` runs.

    Models are trained on distinct profiles, weighted by filer count.
    """
    features = array_to_vector(col("profile")).alias("features")
    profiles = checkpoint(build_filer_profiles(filings))
    training_data = checkpoint(
        profiles.groupBy("profile").count().select(features, "count")
    )
    if training_data.isEmpty():
        return profiles.select("filer_id", "n_filings", lit(0).alias("peer_group"))

    # The default solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=n_clusters,
        weightCol="count",
        predictionCol="peer_group",
        maxIter=100,
        solver="row",
    )
    param_maps = ({kmeans.seed: seed} for seed in range(n_init))
    models = map_concurrently(
        filings.sparkSession, partial(kmeans.fit, training_data), param_maps
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.select("*", features)).select(
        "filer_id", "n_filings", "peer_group"
    )
