"""Row-level transformations between zones: fetched records to raw, and raw to curated."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when, xxhash64

from docketlake.functions import dates
from docketlake.functions.identifiers import mask_cik
from docketlake.operators.joins import (
    with_bloom_flag,
    lookup_join,
    find_duplicate_key_hashes,
)
from docketlake.operators.ordering import last_per_key
from docketlake.operators.quality import filter_valid_filings
from docketlake.schemas import (
    COMPANY_COLUMN,
    CURATED_COLUMNS,
    FETCH_ORDER,
    FILING_COLUMNS,
    INPUT_TABLE_SCHEMAS,
)
from docketlake.sources.tables import create_local_dataframe

Mask = Callable[[Column], Column]

# Company names and their stock tickers, used when no ticker table is given.
DEFAULT_TICKERS = {
    "JPMorgan Chase": "JPM",
    "Bank of America": "BAC",
    "Wells Fargo": "WFC",
    "Goldman Sachs": "GS",
    "Morgan Stanley": "MS",
    "Citigroup": "C",
}


def create_tickers_df(
    spark: SparkSession, tickers: Mapping[str, str] = DEFAULT_TICKERS
) -> DataFrame:
    """Create a ``tickers`` DataFrame from a small mapping of company names to tickers."""
    return create_local_dataframe(
        spark, tickers.items(), INPUT_TABLE_SCHEMAS["tickers"]
    )


def normalize_filing_dates(filings: DataFrame) -> DataFrame:
    """Format ``filing_date`` as yyyy-MM-dd, the only format that curation accepts."""
    return filings.withColumn("filing_date", dates.padded_date_text(col("filing_date")))


def raw_rows(filings: DataFrame) -> DataFrame:
    """Zero-pad filing dates, drop undated records and add the raw partition keys.

    The keys come from the filing date rather than the fetch time, so a filing lands in the same
    partition regardless of when it is fetched.
    """
    dated = normalize_filing_dates(filings.select(*FILING_COLUMNS)).filter(
        col("filing_date").isNotNull()
    )
    return dated.withColumns(dates.raw_partition_keys(col("filing_date")))


def filter_undated_rows(filings: DataFrame) -> DataFrame:
    """Return records with no parseable filing date, which ``raw_rows`` cannot partition."""
    return filings.filter(dates.lenient_date(col("filing_date")).isNull())


def to_typed_rows(
    raw: DataFrame, parse_date: Callable[[Column], Column] = dates.strict_date
) -> DataFrame:
    """Parse the filing date and year, drop rows with no company or date, and add partition keys."""
    return (
        raw.withColumns(
            {
                "filing_date": parse_date(col("filing_date")),
                "filing_year": dates.parse_year(col("filing_year")),
            }
        )
        .filter(col("company").isNotNull() & col("filing_date").isNotNull())
        .withColumns(dates.curated_partition_keys(col("filing_date")))
    )


def drop_reason() -> Column:
    """Return the reason ``to_typed_rows`` drops a raw row, or null if the row is kept."""
    is_undated = dates.strict_date(col("filing_date")).isNull()
    return when(isnull("company"), "No company").when(
        is_undated, "No date written yyyy-MM-dd"
    )


def mask_ciks(df: DataFrame, mask: Mask = mask_cik) -> DataFrame:
    """Replace the plaintext ``cik`` column with ``cik_masked``."""
    return df.withColumn("cik_masked", mask(col("cik"))).drop("cik")


def standardise_companies(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add ``company_standardised``: the ticker on an exact name match, otherwise the name."""
    mapping = tickers.select("company", "ticker")
    joined = lookup_join(
        df, mapping, ["company"], spread_by=["filing_date", "accession_number"]
    )
    return joined.select(
        *df.columns, coalesce("ticker", "company").alias(COMPANY_COLUMN)
    )


def to_curated_rows(
    raw: DataFrame, tickers: DataFrame, mask: Mask = mask_cik, keep: Sequence[str] = ()
) -> DataFrame:
    """Curate raw rows, returning the ``keep`` columns followed by the ten curated columns.

    Does not filter by form type or deduplicate. Also supports streaming DataFrames.
    """
    standardised = standardise_companies(to_typed_rows(raw), tickers)
    return mask_ciks(standardised, mask).select(*keep, *CURATED_COLUMNS)


def get_latest_records(filings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest valid record for each accession number.

    The result has the key, the fetch order columns and ``columns``. Most filings are fetched only
    once, so their records bypass the deduplication shuffle.
    """
    key = "accession_number"
    valid = filter_valid_filings(filings).select(
        *dict.fromkeys((key, *FETCH_ORDER, *columns))
    )
    flagged = with_bloom_flag(
        valid, xxhash64(key), find_duplicate_key_hashes(filings, key), "_rivalled"
    )
    deduplicated = last_per_key(
        flagged.filter("_rivalled").drop("_rivalled"), [key], FETCH_ORDER
    )
    return flagged.filter("NOT _rivalled").drop("_rivalled").unionByName(deduplicated)


def get_latest_curated_rows(
    filings: DataFrame,
    tickers: DataFrame,
    mask: Mask = mask_cik,
    keep: Sequence[str] = FETCH_ORDER,
) -> DataFrame:
    """Curate the latest valid record for each accession number, with the ``keep`` columns first."""
    typed = to_typed_rows(
        get_latest_records(filings, FILING_COLUMNS), dates.lenient_date
    )
    masked = standardise_companies(typed, tickers).withColumn(
        "cik_masked", mask(col("cik"))
    )
    return masked.select(*keep, *CURATED_COLUMNS)
