"""Metrics by submitter: the ID prefix of an accession number, often that of a filing agent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lpad, substring, year

from docketlake.functions.dates import lenient_date
from docketlake.functions.identifiers import parse_cik, extract_submitter_id
from docketlake.functions.text import fully_matches
from docketlake.operators.quality import filter_valid_filings
from docketlake.operators.rollups import with_year_share
from docketlake.workspace import checkpoint

# Submitter ID, year and sequence number.
_ACCESSION_PATTERN = "[0-9]{10}-[0-9]{2}-[0-9]{6}"


def compute_filing_agent_share(filings: DataFrame) -> DataFrame:
    """Return third-party filing count, distinct clients and filing share per year and agent."""
    accession_number = col("accession_number")
    cik = col("cik")
    submitter_id = substring(accession_number, 1, 10)
    client_cik = lpad(cik, 10, "0")
    agent_counts = checkpoint(
        filter_valid_filings(filings.filter(submitter_id != client_cik))
        .filter(
            parse_cik(cik).isNotNull()
            & fully_matches(accession_number, _ACCESSION_PATTERN)
        )
        .groupBy(
            year(lenient_date(col("filing_date"))).alias("year"),
            submitter_id.alias("sender"),
        )
        .agg(
            count_distinct(accession_number).alias("n_filings"),
            count_distinct(client_cik).alias("n_clients"),
        )
    )
    return with_year_share(agent_counts, agent_counts, "n_filings")


def find_frequent_senders(filings: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return submitters with at least ``min_percent`` of all records that have a submitter ID.

    Partial aggregation shuffles one count per task and submitter, far less data than the input,
    so ``approx_rows`` is computed exactly.
    """
    counts = (
        filings.groupBy(extract_submitter_id(col("accession_number")).alias("sender"))
        .agg(count("*").alias("approx_rows"))
        .filter(col("sender").isNotNull())
    )
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.filter(col("approx_rows") * 100 >= total * min_percent)
