"""Scans of stored objects and tables for cleartext identifiers and other sensitive values.

Each text is matched in full inside the JVM; only the matches or their counts go downstream.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from docketlake.functions.arrays import running_totals
from docketlake.functions.detectors import BUILTIN_DETECTORS, CATEGORIES, Detector
from docketlake.functions.identifiers import parse_cik
from docketlake.functions.matching import CIK_RULE, IdentifierRule
from docketlake.functions.paths import is_csv_file
from docketlake.functions.text import lower_for_search
from docketlake.operators.crawl import csv_rows
from docketlake.operators.objects import (
    OBJECT_KEYS,
    get_live_versions,
    transform_selected_versions,
)
from docketlake.schemas import IDENTIFIER_COLUMNS
from docketlake.sizing import repartition_small_text_table
from docketlake.sources.catalog import quoted


def find_text_matches(objects: DataFrame, rule: IdentifierRule = CIK_RULE) -> DataFrame:
    """Find every match in each version's content, with its 1-based position in code points.

    Spark's regex functions do not return match positions, so they are computed within each row
    as a cumulative sum of the distances between matches.
    """
    text = col("content_text")
    end_offsets = running_totals(rule.strides(text))
    matches = arrays_zip(end_offsets.alias("end"), rule.find_all(text).alias("value"))
    return (
        repartition_small_text_table(objects.filter(rule.may_match(text)))
        .select("version_id", inline(matches))
        .select(
            "version_id",
            (col("end") - length("value") + 1).alias("match_start"),
            col("value").alias("matched_text"),
        )
    )


def build_text_findings(
    objects: DataFrame, rule: IdentifierRule = CIK_RULE
) -> DataFrame:
    """Return one finding per version whose content matches as plain text. Supports streaming."""
    text = col("content_text")
    occurrences = array_size(rule.find_all(text)).cast("bigint")
    matching_versions = objects.filter(
        ~col("is_delete_marker") & rule.may_match(text) & text.rlike(rule.pattern)
    )
    return matching_versions.select(
        "version_id", *OBJECT_KEYS, occurrences.alias("occurrences")
    )


def object_findings(objects: DataFrame, rule: IdentifierRule = CIK_RULE) -> DataFrame:
    """Like ``build_text_findings``, but scan CSV files cell by cell, with headers as context."""
    is_csv = is_csv_file(col("object_path"))
    matches_per_cell = transform(
        "cells",
        lambda cell, position: rule.count_in_cell(cell, get("header", position)),
    )
    matches_per_record = aggregate(
        matches_per_cell, lit(0), lambda total, count: total + count
    )
    csv_findings = (
        csv_rows(objects.filter(is_csv))
        .filter(col("record_no") > 0)
        .groupBy("version_id", *OBJECT_KEYS)
        .agg(F.sum(matches_per_record).alias("occurrences"))
        .filter(col("occurrences") > 0)
    )
    return csv_findings.unionByName(build_text_findings(objects.filter(~is_csv), rule))


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def find_cell_matches(
    df: DataFrame, id_column: str, rule: IdentifierRule = CIK_RULE
) -> DataFrame:
    """Find the cells in string columns that contain matches. Duplicate rows count once."""
    match_counts = (
        struct(
            lit(name).alias("column_name"),
            rule.count_in_cell(col(name), lit(name)).alias("occurrences"),
        )
        for name in _get_string_columns(df)
    )
    return (
        df.select(id_column, inline(array(*match_counts)))
        .filter("occurrences > 0")
        .distinct()
    )


def audit_exposure(
    tables_by_zone: Mapping[str, DataFrame], rule: IdentifierRule = CIK_RULE
) -> DataFrame:
    """Audit every string column of one table per zone, in a single pass over each table.

    Cleartext ids are allowed only in the raw zone; the refined zone allows no identifiers at all.
    """
    zone = col("lake_zone")
    column = col("column_name")
    is_identifier = column.isin(*IDENTIFIER_COLUMNS)
    is_cleartext = (col("n_matching") > 0) | (column == "cik")
    is_violation = ((zone != "raw") & is_cleartext) | (
        (zone == "refined") & is_identifier
    )
    match_counts = (
        count_matches_by_column(df, _get_string_columns(df), rule).select(
            lit(zone_name).alias("lake_zone"), "*"
        )
        for zone_name, df in tables_by_zone.items()
    )
    return reduce(DataFrame.unionByName, match_counts).withColumns(
        {"is_identifier": is_identifier, "violation": is_violation}
    )


def count_matches_by_column(
    df: DataFrame, columns: Sequence[str], rule: IdentifierRule, *keys: Column
) -> DataFrame:
    """Count non-null cells and matching string cells per ``keys`` group and column."""
    string_columns = _get_string_columns(df)

    def count_cells(name: str) -> Column:
        cell = col(quoted(name))
        has_match = (
            rule.count_in_cell(cell, lit(name)) > 0
            if name in string_columns
            else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            F.count(cell).alias("n_cells"),
            count_if(has_match).alias("n_matching"),
        )

    aggregated = df.groupBy(*keys).agg(
        array(*map(count_cells, columns)).alias("tallies")
    )
    return aggregated.select(*aggregated.columns[:-1], inline("tallies"))


def find_exposed_filers(
    objects: DataFrame, filers: DataFrame, rule: IdentifierRule = CIK_RULE
) -> DataFrame:
    """Find registered filers whose cleartext id appears in live objects outside the raw zone."""
    non_raw_objects = objects.filter(col("lake_zone") != "raw")
    text = col("content_text")

    def extract_matches(versions: DataFrame) -> DataFrame:
        return versions.filter(rule.may_match(text)).select(
            "version_id", "lake_zone", explode(rule.find_all(text)).alias("match")
        )

    exposures = (
        transform_selected_versions(
            non_raw_objects, get_live_versions(non_raw_objects), extract_matches
        )
        .groupBy(parse_cik(col("match")).alias("filer_id"), "lake_zone")
        .agg(
            count_distinct("version_id").alias("n_objects"),
            F.count("*").alias("occurrences"),
        )
    )
    registry = filers.groupBy(parse_cik(col("cik")).alias("filer_id")).agg(
        min_by("company", "company_ord").alias("company")
    )
    return exposures.join(registry, "filer_id").select(
        "filer_id", "lake_zone", "company", "n_objects", "occurrences"
    )


def scan_sensitive_data(
    objects: DataFrame, detectors: Sequence[Detector] = BUILTIN_DETECTORS
) -> DataFrame:
    """Return one row per live text object with match counts by category and the detected types.

    Objects without matches are included as evidence that they were scanned. The matched values
    are never reported.
    """
    text = col("content_text")
    match_counts = (
        when(detector.may_match(col("searchable")), detector.count(text))
        .otherwise(0)
        .alias(detector.name)
        for detector in detectors
    )

    def run_detectors(versions: DataFrame) -> DataFrame:
        return (
            repartition_small_text_table(versions.filter(text.isNotNull()))
            .withColumn("searchable", lower_for_search(text))
            .select("version_id", *OBJECT_KEYS, *match_counts)
        )

    def sum_category_matches(category: str) -> Column:
        detector_counts = (
            col(detector.name)
            for detector in detectors
            if detector.category == category
        )
        return sum(detector_counts, lit(0).cast("bigint")).alias(f"n_{category}")

    detected_types = (
        when(col(detector.name) > 0, detector.name) for detector in detectors
    )
    return (
        transform_selected_versions(objects, get_live_versions(objects), run_detectors)
        .withColumn("detected_types", concat_ws(",", *detected_types))
        .select(
            "version_id",
            *OBJECT_KEYS,
            *map(sum_category_matches, CATEGORIES),
            "detected_types",
        )
        .withColumn("is_sensitive", col("detected_types") != "")
    )
