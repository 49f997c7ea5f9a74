"""Forecast a year's monthly filing volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_divide, when, zeroifnull

from docketlake.forms import ANNUAL_REPORT, QUARTERLY_REPORT
from docketlake.functions.dates import curated_partition_keys, lenient_date
from docketlake.operators.quality import filter_valid_filings
from docketlake.schemas import INT, STRING, build_schema
from docketlake.sources.tables import create_local_dataframe

# Exponential decay factor per year, used to down-weight older years in the seasonal profile.
_YEARLY_DECAY = 0.7


def forecast_monthly_filings(
    filings: DataFrame,
    year: int,
    form_types: Sequence[str] = (ANNUAL_REPORT, QUARTERLY_REPORT),
) -> DataFrame:
    """Return forecast and actual distinct filing counts per form type and month of ``year``.

    The most recent prior year's total is distributed across months using a seasonal profile. The
    profile is a weighted average of all prior years, because weekends shift filing deadlines
    between adjacent months from year to year.
    """
    volumes = (
        filter_valid_filings(filings)
        .filter(col("form_type").isin(*form_types))
        .withColumns(curated_partition_keys(lenient_date(col("filing_date"))))
        .groupBy("form_type", "year", "month")
        .agg(count_distinct("accession_number").alias("volume"))
    )
    month_spine = create_local_dataframe(
        filings.sparkSession,
        [(form_type, month) for form_type in form_types for month in range(1, 13)],
        build_schema(form_type=STRING, month=INT),
    )
    form_window = Window.partitionBy("form_type")
    volume = col("volume")
    past_year = when(col("year") < year, col("year"))
    weight = F.pow(lit(_YEARLY_DECAY), col("base_year") - past_year)
    monthly_stats = (
        volumes.unionByName(month_spine, allowMissingColumns=True)
        .withColumn("base_year", F.max(past_year).over(form_window))
        .groupBy("form_type", "month")
        .agg(
            F.sum(when(col("year") == year, volume).otherwise(0)).alias(
                "actual_filings"
            ),
            F.sum(when(col("year") == col("base_year"), volume)).alias("base"),
            F.sum(volume * weight).alias("season"),
        )
    )
    forecast = F.sum("base").over(form_window) * try_divide(
        "season", F.sum("season").over(form_window)
    )
    return monthly_stats.select(
        "form_type",
        "month",
        "actual_filings",
        F.round(zeroifnull(forecast), 3).alias("forecast_filings"),
    )
