"""Train a classifier on past review labels to predict which newer findings are actionable."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, length, lit, lower

from docketlake.functions.paths import file_extension, top_level_folder
from docketlake.functions.text import empty_if_null
from docketlake.operators.joins import lookup_join
from docketlake.workspace import checkpoint, make_unique_location

ACTIONABLE = "actionable"
EXPECTED = "expected"

# Number of feature hashing buckets. All features are hashed, regardless of frequency.
_N_FEATURES = 2**16
_REGULARISATION = 1e-3
# Round scores to hide floating-point noise caused by task completion order during training.
_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class TriageModel:
    """Logistic regression on features like 'zone=raw', or a base rate if a class is missing."""

    regression: PipelineModel | None
    base_rate: float

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``actionable_score``. Features not seen in training do not contribute to it."""
        if self.regression is None:
            return findings.withColumn("actionable_score", lit(self.base_rate))
        score = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
        scored = self.regression.transform(findings)
        return scored.select(*findings.columns, score.alias("actionable_score"))


def score_findings(findings: DataFrame, objects: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled findings created before ``cutoff`` and score all findings from then on."""
    features = with_features(findings, objects)
    is_before_cutoff = col("created_at").cast("date") < cutoff
    scored = fit(features.filter(is_before_cutoff)).score(
        features.filter(~is_before_cutoff)
    )
    return scored.select("finding_id", "review_label", "actionable_score")


def with_features(findings: DataFrame, objects: DataFrame) -> DataFrame:
    """Deduplicate findings and add ``traits``, an array of finding and object version features."""
    versions = objects.select("version_id", "object_path", "size_bytes")
    features = {
        "zone": col("lake_zone"),
        "type": lower("finding_type"),
        "severity": col("severity"),
        "folder": top_level_folder(col("object_path")),
        "extension": file_extension(col("object_path")),
        "size_digits": length(col("size_bytes").cast("string")).cast("string"),
    }
    tokens = (
        concat(lit(f"{name}="), empty_if_null(value))
        for name, value in features.items()
    )
    return lookup_join(
        findings.distinct(), versions, ["version_id"], ["finding_id"]
    ).select("finding_id", "created_at", "review_label", array(*tokens).alias("traits"))


def fit(findings: DataFrame) -> TriageModel:
    """Fit a logistic regression on the ``traits`` column of labelled findings.

    Features are categorical, so training uses one weighted row per feature combination and label.
    """
    training_data = checkpoint(
        findings.filter(col("review_label").isin(ACTIONABLE, EXPECTED))
        .groupBy(
            "traits", (col("review_label") == ACTIONABLE).cast("int").alias("label")
        )
        .count()
    )
    label_counts = dict(training_data.groupBy("label").sum("count").collect())
    base_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    if len(label_counts) < 2:
        return TriageModel(None, base_rate)

    encoder = HashingTF(
        numFeatures=_N_FEATURES, inputCol="traits", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, tol=1e-4
    )
    # Save and reload the model to drop its session reference, which cannot be serialised to tasks.
    model_path = make_unique_location(findings.sparkSession, "triage_model")
    regression.fit(encoder.transform(training_data)).save(model_path)
    return TriageModel(
        PipelineModel([encoder, LogisticRegressionModel.load(model_path)]), base_rate
    )
