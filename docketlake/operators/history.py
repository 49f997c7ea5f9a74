"""Change history of fetched records: filer name changes and filing corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct

from docketlake.functions.dates import lenient_date
from docketlake.functions.identifiers import unpadded_cik
from docketlake.operators.curate import normalize_filing_dates
from docketlake.operators.ordering import last_per_key, with_previous
from docketlake.operators.quality import (
    filter_filings_with_valid_cik,
    prefilter_duplicate_filings,
    filter_valid_filings,
)
from docketlake.schemas import FETCH_ORDER

CORRECTABLE_FIELDS = ("company", "form_type", "filing_date", "primary_document")


def build_filer_name_history(filings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of filer names, with validity ranges based on filing date.

    Each day's name comes from its latest record, so the window sees one row per filer and day.
    """
    name_records = filter_filings_with_valid_cik(filings).select(
        "filer_id",
        lenient_date(col("filing_date")).alias("valid_from"),
        "company",
        *FETCH_ORDER
    )
    filer_window = Window.partitionBy("filer_id").orderBy("valid_from")
    return (
        last_per_key(name_records, ["filer_id", "valid_from"], FETCH_ORDER)
        .withColumn(
            "is_change", ~col("company").eqNullSafe(lag("company").over(filer_window))
        )
        .filter("is_change")
        .withColumn("valid_to", lead("valid_from").over(filer_window))
        .select("filer_id", "valid_from", "valid_to", "company")
    )


def find_filing_corrections(filings: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive records of a filing.

    Related filers share accession numbers, so a filing is keyed by accession number and CIK.
    Padding differences in the CIK or date do not count as corrections.
    """
    versions = (
        normalize_filing_dates(
            filter_valid_filings(prefilter_duplicate_filings(filings))
        )
        .withColumn("cik", unpadded_cik(col("cik")))
        .select("accession_number", "cik", *FETCH_ORDER, *CORRECTABLE_FIELDS)
        .distinct()
    )
    record_struct = struct("record_id", *CORRECTABLE_FIELDS)
    comparisons = (
        struct(
            lit(field).alias("field_name"),
            col("previous")[field].alias("old_value"),
            col(field).alias("new_value"),
        )
        for field in CORRECTABLE_FIELDS
    )
    return (
        with_previous(
            versions,
            ["accession_number", "cik"],
            FETCH_ORDER,
            record_struct,
            "previous",
        )
        .filter(col("previous").isNotNull())
        .select("*", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "record_id",
            "field_name",
            "accession_number",
            col("previous.record_id").alias("previous_record_id"),
            "old_value",
            "new_value",
        )
    )
