"""Infer form types from document names and filing dates to impute missing values."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    floor,
    greatest,
    last_day,
    lit,
    lower,
    min_by,
    month,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from docketlake.functions.dates import lenient_date, strict_date
from docketlake.functions.text import ascii_upper, null_if_empty, empty_if_null
from docketlake.operators.joins import lookup_join
from docketlake.workspace import checkpoint_to_parquet

# Backoff contexts (feature subsets), most specific first. The empty one matches every record.
_CONTEXTS = (
    ("shape", "delay", "period"),
    ("shape", "delay"),
    ("delay", "period"),
    ("shape",),
    (),
)
# Minimum number of training records for a context to take precedence over a more general one.
_MIN_EXAMPLES = 3
_DATE_IN_NAME = r"(?<![0-9])(?:19|20)[0-9]{2}[01][0-9][0-3][0-9](?![0-9])"


def infer_form_types(filings: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled records fetched before ``cutoff`` and predict the form type of the rest.

    The model is a lookup table of the most frequent form per context, backing off from specific
    contexts to general ones. Training only requires counting, and each distinct feature
    combination is scored once. The counts are exact, so predictions are deterministic.
    """
    is_before_cutoff = col("fetched_at").cast("date") < cutoff
    records = checkpoint_to_parquet(
        filings.select(
            "record_id", "fetched_at", "form_type", "primary_document", "filing_date"
        )
        .distinct()
        .transform(_with_features)
        .withColumn("known_form", ascii_upper(null_if_empty(trim("form_type"))))
        .withColumn("trains", col("known_form").isNotNull() & is_before_cutoff)
        .select("record_id", "known_form", "trains", "predictors"),
        "form_records",
    )
    training_counts = (
        records.filter("trains").groupBy("predictors", "known_form").count()
    )
    model = (
        _explode_contexts(training_counts)
        .groupBy("context", "known_form")
        .agg(F.sum("count").alias("n"))
        .groupBy("context")
        .agg(
            min_by("known_form", struct(-col("n"), "known_form")).alias("form"),
            (F.sum("n") < _MIN_EXAMPLES).alias("is_rare"),
        )
    )
    inference_records = records.filter(~col("trains"))
    predictions = checkpoint_to_parquet(
        lookup_join(
            _explode_contexts(inference_records.select("predictors").distinct()),
            model,
            ["context"],
            spread_by=["predictors"],
            how="inner",
        )
        .groupBy("predictors")
        .agg(min_by("form", struct("is_rare", "generality")).alias("predicted_form")),
        "form_predictions",
    )
    predicted = lookup_join(
        inference_records, predictions, ["predictors"], spread_by=["record_id"]
    )
    return predicted.select("record_id", "known_form", "predicted_form")


def _with_features(records: DataFrame) -> DataFrame:
    """Add a ``predictors`` struct of features derived from the document name and filing date.

    A document name contains either the form type or the end date of the reporting period.
    ``shape`` is the name with its company prefix and long numbers masked. For names with a date,
    ``delay`` buckets the days until filing, and ``period`` is the month of a month-end date, or 0.
    """
    document_name = lower(empty_if_null(col("primary_document")))
    date_digits = regexp_extract(document_name, _DATE_IN_NAME, 0)
    period_end = col("period_end")
    days = col("days")
    # Deadlines fall within about three months, so narrow buckets there help distinguish forms.
    delay = when(days < 100, floor(greatest(days, lit(-1)) / 3)).when(
        days >= 100, floor(days / 100) * 100
    )
    period = when(period_end == last_day(period_end), month(period_end)).when(
        period_end.isNotNull(), 0
    )
    name_pattern = regexp_replace(document_name, r"\A[^-/]*-|[0-9]{4,}", "#")
    return (
        records.withColumn(
            "named_date", regexp_replace(date_digits, "(....)(..)(..)", "$1-$2-$3")
        )
        .withColumn("period_end", strict_date(col("named_date")))
        .withColumn("days", datediff(lenient_date(col("filing_date")), period_end))
        .withColumn(
            "predictors",
            struct(
                name_pattern.alias("shape"),
                delay.alias("delay"),
                period.alias("period"),
            ),
        )
    )


def _explode_contexts(df: DataFrame) -> DataFrame:
    """Explode to one row per context hash, skipping contexts whose first feature is null."""

    def hash_context(feature_names: tuple[str, ...]) -> Column:
        values = [col("predictors")[name] for name in feature_names]
        string_values = (empty_if_null(value.cast("string")) for value in values)
        context_hash = xxhash64(lit(",".join(feature_names)), *string_values)
        return when(values[0].isNotNull(), context_hash) if values else context_hash

    contexts = posexplode(array(*map(hash_context, _CONTEXTS))).alias(
        "generality", "context"
    )
    return df.select("*", contexts).filter(col("context").isNotNull())
