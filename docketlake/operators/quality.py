"""Validation, deduplication and data-quality reports over fetched filing records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from docketlake.functions import validation
from docketlake.functions.dates import curated_partition_keys, lenient_date
from docketlake.functions.identifiers import parse_cik, unpadded_cik
from docketlake.operators.joins import prefilter_duplicate_keys
from docketlake.operators.ordering import first_per_key
from docketlake.schemas import FETCH_ORDER, FILING_COLUMNS, RAW_PARTITION_KEYS


def filter_valid_filings(filings: DataFrame) -> DataFrame:
    """Return the records that pass every validation check."""
    return filings.filter(validation.is_valid())


def filter_rejected_filings(filings: DataFrame) -> DataFrame:
    """Return the records that fail validation, with all their columns plus a ``reason``."""
    return filings.filter(~validation.is_valid()).withColumn(
        "reason", validation.reason()
    )


def filter_filings_with_valid_cik(filings: DataFrame) -> DataFrame:
    """Return valid records whose CIK parses to a positive number, added as ``filer_id``."""
    with_filer_id = filter_valid_filings(filings).withColumn(
        "filer_id", parse_cik(col("cik"))
    )
    return with_filer_id.filter(col("filer_id") > 0)


def prefilter_duplicate_filings(filings: DataFrame) -> DataFrame:
    """Return all records with a duplicate accession number; may include false positives."""
    return prefilter_duplicate_keys(filings, "accession_number")


def get_earliest_records(filings: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the earliest valid record of each accession number."""
    required_columns = dict.fromkeys(("accession_number", *FETCH_ORDER, *columns))
    valid_filings = filter_valid_filings(filings).select(*required_columns)
    return first_per_key(valid_filings, ["accession_number"], FETCH_ORDER).select(
        *columns
    )


def dedup_accessions(filings: DataFrame) -> DataFrame:
    """Keep the earliest valid record of each accession number, across filers and batches."""
    return get_earliest_records(filings, "record_id", *FILING_COLUMNS)


def duplicate_accessions(filings: DataFrame) -> DataFrame:
    """Find accession numbers with duplicate valid records, with their filer and batch counts."""
    return (
        filter_valid_filings(filings)
        .groupBy("accession_number")
        .agg(
            (count("*") - 1).alias("n_skipped"),
            min_by("record_id", struct(*FETCH_ORDER)).alias("kept_record_id"),
            count_distinct(unpadded_cik(col("cik"))).alias("n_filers"),
            count_distinct("batch_id").alias("n_batches"),
        )
        .filter(col("n_skipped") > 0)
    )


def summarise_batches(filings: DataFrame) -> DataFrame:
    """Count each batch's total, new and duplicate records, and its validation failures by cause."""
    cause = col("cause")
    validation_counts = (
        filings.select("batch_id", validation.failure_cause().alias("cause"))
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(cause == name).alias(f"n_{name}")
                for name in validation.FAILURE_CAUSES
            ),
            count_if(cause.isNull()).alias("n_valid"),
        )
    )
    saved_counts = get_earliest_records(filings, "batch_id").groupBy("batch_id").count()
    return (
        validation_counts.join(saved_counts, "batch_id", "left")
        .withColumn("n_saved", zeroifnull("count"))
        .withColumn("n_duplicate", col("n_valid") - col("n_saved"))
        .drop("n_valid", "count")
    )


def count_late_arrivals(filings: DataFrame) -> DataFrame:
    """Count filings that arrived after their month's first load, and the reloads they require."""
    batch_counts = (
        get_earliest_records(filings, "batch_id", "filing_date")
        .withColumns(curated_partition_keys(lenient_date(col("filing_date"))))
        .groupBy("year", "month", "batch_id")
        .count()
    )
    return batch_counts.groupBy("year", "month").agg(
        F.sum("count").alias("n_filings"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        (F.sum("count") - min_by("count", "batch_id")).alias("n_late"),
        (count("*") - 1).alias("n_reloads"),
    )


def split_last_batch(filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the records into (earlier batches, latest batch)."""
    last_batch_id = lit(filings.agg(F.max("batch_id")).first()[0])
    return filings.filter(col("batch_id") < last_batch_id), filings.filter(
        col("batch_id") == last_batch_id
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str] = FILING_COLUMNS
) -> DataFrame:
    """Profile string columns: null, empty, untrimmed and distinct counts, and maximum length.

    A single scan counts each (column, value) pair; all metrics are derived from those counts.
    """
    value, frequency = col("value"), col("count")
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Placeholder rows keep every column in the report when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    is_untrimmed = value.startswith(" ") | value.endswith(" ")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("n_null"),
            F.sum(when(value == "", frequency).otherwise(0)).alias("n_empty"),
            F.sum(when(is_untrimmed, frequency).otherwise(0)).alias("n_outer_space"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
        )
    )


def profile_values(df: DataFrame) -> DataFrame:
    """Profile each column by ``position``: non-null and distinct counts, and bigint min and max.

    Columns with no non-null values are omitted.
    """
    renamed = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    cells = array(
        *(_cell_struct(col(name), data_type) for name, data_type in renamed.dtypes)
    )
    return _profile_cells(
        renamed.select(posexplode(cells).alias("position", "cell")), "position"
    )


def profile_texts(text_values: DataFrame) -> DataFrame:
    """Like ``profile_values``, but per ``column_name`` over rows of ``text`` and ``data_type``."""
    text = col("text")
    numeric_cells = (
        when(
            col("data_type") == data_type,
            _cell_struct(text.try_cast(data_type), data_type),
        )
        for data_type in ("bigint", "double")
    )
    cell = coalesce(*numeric_cells, _cell_struct(text, "string"))
    return _profile_cells(
        text_values.select("column_name", cell.alias("cell")), "column_name"
    )


def _cell_struct(value: Column, data_type: str) -> Column:
    return struct(
        # Adding zero normalises -0.0 to 0.0.
        (value + 0 if data_type == "double" else value).cast("string").alias("value"),
        (value if data_type == "bigint" else lit(None).cast("bigint")).alias("number"),
    )


def _profile_cells(cells: DataFrame, group_key: str) -> DataFrame:
    return (
        cells.filter("cell.value IS NOT NULL")
        .groupBy(group_key, "cell.value", "cell.number")
        .count()
        .groupBy(group_key)
        .agg(
            F.sum("count").alias("n_values"),
            count("*").alias("n_distinct"),
            F.min("number").alias("min_integer"),
            F.max("number").alias("max_integer"),
        )
    )


def count_rows_by_partition(raw: DataFrame) -> DataFrame:
    """Count the rows in each month partition of the raw table."""
    return raw.groupBy(*RAW_PARTITION_KEYS).agg(count("*").alias("n_rows"))


def reconcile_partitions(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Compare raw and curated row counts per month to detect rows lost during curation."""
    raw_counts = count_rows_by_partition(raw).select(
        col("ingest_year").cast("int").alias("year"),
        col("ingest_month").cast("int").alias("month"),
        col("n_rows").alias("raw_rows"),
    )
    curated_counts = curated.groupBy("year", "month").agg(
        count("*").alias("curated_rows")
    )
    return (
        raw_counts.join(curated_counts, ["year", "month"], "full")
        .fillna(0, ["raw_rows", "curated_rows"])
        .withColumn(
            "status", reconciliation_status(col("raw_rows"), col("curated_rows"))
        )
    )


def reconciliation_status(expected_count: Column, curated_count: Column) -> Column:
    """Classify a month by comparing its curated row count with the expected count."""
    return (
        when(curated_count == expected_count, "match")
        .when(curated_count == 0, "missing_in_curated")
        .otherwise("count_differs")
    )
