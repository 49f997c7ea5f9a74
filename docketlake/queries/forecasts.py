"""Filing predictions, returned with actual values where available."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketlake.models import filing_volume, form_types, report_dates
from docketlake.queries.inputs import curated_filings
from docketlake.sources.tables import read_table


def predict_annual_report_dates(
    spark: SparkSession, tables: str, year: int = 2025
) -> DataFrame:
    """Predict each company's annual report filing date in ``year`` from prior years."""
    return report_dates.predict_report_dates(curated_filings(spark, tables), year)


def forecast_monthly_filings(
    spark: SparkSession, tables: str, year: int = 2025
) -> DataFrame:
    """Forecast the monthly volume of annual and quarterly reports in ``year`` from prior years."""
    return filing_volume.forecast_monthly_filings(
        read_table(spark, tables, "filings"), year
    )


def infer_form_types(
    spark: SparkSession, tables: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the form type of records that lack one or were fetched on or after ``cutoff``."""
    return form_types.infer_form_types(read_table(spark, tables, "filings"), cutoff)
