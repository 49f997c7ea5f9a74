"""Bounded-size sketches and histograms for distinct counts and quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from docketlake.operators.rollups import COMPANY_COLUMN

# 2**14 registers: about 8 KB per month and a standard error below one percent.
SKETCH_PRECISION = 14
SEASON_PERCENTILES = (10, 50, 90)


def build_monthly_filer_sketches(curated: DataFrame) -> DataFrame:
    """Return the exact filing count and a HyperLogLog sketch of companies for each month."""
    # Hash the names first: the sketch ignores empty strings, which count as a company name here.
    sketch = hll_sketch_agg(xxhash64(COMPANY_COLUMN), SKETCH_PRECISION)
    return curated.groupBy("year", "month").agg(
        count("*").alias("total_filings"), sketch.alias("filer_sketch")
    )


def estimate_unique_filers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct filers per month, per year and overall by merging monthly sketches."""
    grain = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    # A sketch's running estimate depends on input order. A self-union removes that dependency.
    merged_sketch = hll_union_agg("filer_sketch")
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return (
        sketches.rollup("year", "month")
        .agg(
            grain.alias("grain"),
            F.sum("total_filings").alias("total_filings"),
            estimate.alias("approx_filers"),
        )
        .select("grain", "year", "month", "total_filings", "approx_filers")
    )


def compute_filing_date_percentiles(curated: DataFrame) -> DataFrame:
    """Return the 10th, 50th and 90th percentile filing dates per year and form type.

    A year's daily histogram has at most 366 bins, so it is smaller than a quantile sketch and exact.
    """
    year_form_window = Window.partitionBy("year", "form_type")
    daily_counts = (
        curated.groupBy("year", "form_type", "filing_date")
        .count()
        .withColumn(
            "so_far", F.sum("count").over(year_form_window.orderBy("filing_date"))
        )
        .withColumn("in_all", F.sum("count").over(year_form_window))
    )
    percentile_dates = (
        F.min(
            when(col("so_far") * 100 >= col("in_all") * percentile, col("filing_date"))
        ).alias(f"p{percentile}_date")
        for percentile in SEASON_PERCENTILES
    )
    return daily_counts.groupBy("year", "form_type").agg(
        F.sum("count").alias("n_filings"), *percentile_dates
    )
