"""Predict the filing date of each company's next annual report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    col,
    collect_list,
    date_add,
    dayofyear,
    floor,
    least,
    lit,
    make_date,
    next_day,
    sort_array,
    struct,
    transform,
    weekday,
    when,
)

from docketlake.forms import ANNUAL_REPORT
from docketlake.operators.rollups import COMPANY_COLUMN

# Maximum day-of-year difference for two reports to count as the same filing season.
_TOLERANCE_DAYS = 10
# Exponential decay factor per year, used to down-weight older reports.
_YEARLY_DECAY = 0.75
_SATURDAY = 5


def predict_report_dates(curated: DataFrame, year: int) -> DataFrame:
    """Return predicted and actual dates in ``year`` for companies that reported the prior year.

    Companies report at about the same time each year, apart from occasional delays and fiscal year
    changes. The prediction is the mean day of the filing season with the highest recency-weighted
    report count, adjusted for weekends. It does not use filings from ``year`` or later.
    """
    report = struct(
        dayofyear("date").alias("day"),
        F.pow(lit(_YEARLY_DECAY), year - col("year")).alias("weight"),
    )
    return (
        curated.filter((col("form_type") == ANNUAL_REPORT) & (col("year") <= year))
        .groupBy(COMPANY_COLUMN, "year")
        .agg(F.min("filing_date").alias("date"))
        .groupBy(COMPANY_COLUMN)
        .agg(
            F.min(when(col("year") == year - 1, col("date"))).alias("previous_date"),
            F.min(when(col("year") == year, col("date"))).alias("actual_date"),
            sort_array(collect_list(when(col("year") < year, report))).alias("history"),
        )
        .filter(col("previous_date").isNotNull())
        .withColumn("anchor", _best_supported_day(col("history")))
        .withColumn("season", _reports_near(col("history"), col("anchor")))
        .select(
            COMPANY_COLUMN,
            "previous_date",
            "actual_date",
            _to_business_day(year, _mean_day(col("season"))).alias("predicted_date"),
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _reports_near(history: Column, day: Column) -> Column:
    return F.filter(
        history, lambda report: F.abs(report["day"] - day) <= _TOLERANCE_DAYS
    )


def _best_supported_day(history: Column) -> Column:
    def compute_support(report: Column) -> Column:
        total_weight = _array_sum(_reports_near(history, report["day"])["weight"])
        return struct(total_weight.alias("support"), report["day"].alias("day"))

    return array_max(transform(history, compute_support))["day"]


def _mean_day(reports: Column) -> Column:
    # Round down, since historical dates already include weekend delays.
    return floor(_array_sum(reports["day"]) / array_size(reports)).cast("int")


def _to_business_day(year: int, day_of_year: Column) -> Column:
    date = date_add(make_date(lit(year), lit(1), lit(1)), day_of_year - 1)
    business_day = when(weekday(date) >= _SATURDAY, next_day(date, "Monday")).otherwise(
        date
    )
    return least(business_day, make_date(lit(year), lit(12), lit(31)))
