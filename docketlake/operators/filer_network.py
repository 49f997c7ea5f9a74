"""Graph analysis of filers connected by shared filings or company names.

Filers that share a filing or name are connected through a single hub rather than pairwise, so the
edge count is at most the number of filer-filing or filer-name associations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, trim, when, zeroifnull

from docketlake.functions.identifiers import parse_cik
from docketlake.operators.graph import connected_components, find_nearest_sources
from docketlake.operators.joins import lookup_join
from docketlake.operators.quality import (
    filter_filings_with_valid_cik,
    prefilter_duplicate_filings,
)
from docketlake.workspace import checkpoint_to_parquet

# Accession numbers with this sender prefix mean 'unknown' and must not connect filers.
_PLACEHOLDER_SENDER = "0" * 10


def _find_shared_filings(filings: DataFrame) -> DataFrame:
    """Return the filers of each multi-filer accession number, with its min and max filer ID."""
    filing_filers = checkpoint_to_parquet(
        filter_filings_with_valid_cik(prefilter_duplicate_filings(filings))
        .filter(~col("accession_number").startswith(_PLACEHOLDER_SENDER))
        .select("accession_number", "filer_id")
        .distinct(),
        "claims",
    )
    shared = (
        filing_filers.groupBy("accession_number")
        .agg(
            F.min("filer_id").alias("lowest"),
            F.max("filer_id").alias("highest"),
            count("*").alias("n_filers"),
        )
        .filter(col("n_filers") > 1)
    )
    return lookup_join(
        filing_filers, shared, ["accession_number"], spread_by=["filer_id"], how="inner"
    )


def _with_component(
    filers: DataFrame, components: DataFrame, output_column: str
) -> DataFrame:
    labels = components.withColumnRenamed("node", "filer_id")
    labelled = filers.join(labels, "filer_id", "left")
    return labelled.withColumn(output_column, coalesce("component", "filer_id")).drop(
        "component"
    )


def find_cofiler_groups(filings: DataFrame) -> DataFrame:
    """Assign each filer to a group: its connected component in the shared-filing graph."""
    filers = filter_filings_with_valid_cik(filings).select("filer_id").distinct()
    edges = _find_shared_filings(filings).withColumnsRenamed(
        {"filer_id": "a", "lowest": "b"}
    )
    components = connected_components(edges)
    sizes = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("n_others")
    )
    grouped = _with_component(filers, components, "group_id")
    return lookup_join(grouped, sizes, ["group_id"], spread_by=["filer_id"]).select(
        "filer_id", "group_id", (zeroifnull("n_others") + 1).alias("group_size")
    )


def resolve_company_identities(filings: DataFrame) -> DataFrame:
    """Resolve each company name to an identity: its connected component in the filer-name graph."""
    name_filer_pairs = checkpoint_to_parquet(
        filter_filings_with_valid_cik(filings)
        .filter(trim("company") != "")
        .select("company", "filer_id")
        .distinct(),
        "name_ties",
    )
    names = name_filer_pairs.groupBy("company").agg(F.min("filer_id").alias("filer_id"))
    edges = lookup_join(
        name_filer_pairs.withColumnRenamed("filer_id", "a"),
        names.withColumnRenamed("filer_id", "b"),
        ["company"],
        spread_by=["a"],
    )
    members = names.unionByName(
        name_filer_pairs.select("filer_id").distinct(), allowMissingColumns=True
    )
    resolved = checkpoint_to_parquet(
        _with_component(members, connected_components(edges), "identity_id"),
        "identities",
    )
    is_name = col("company").isNotNull()
    sizes = resolved.groupBy("identity_id").agg(
        count_if(~is_name).alias("n_filers"), count_if(is_name).alias("n_names")
    )
    return lookup_join(
        resolved.filter(is_name), sizes, ["identity_id"], ["company"]
    ).select("company", "identity_id", "n_filers", "n_names")


def find_registry_affiliates(filings: DataFrame, filers: DataFrame) -> DataFrame:
    """Find unregistered filers connected to a registered filer by shared filings, with hop counts.

    A filing with two filers is an edge between them. A filing with more becomes a hub node, half a
    hop from each filer. The hyphen in its accession number prevents collisions with filer IDs.
    """
    is_pair = col("n_filers") == 2
    edges = (
        _find_shared_filings(filings)
        .filter(~is_pair | (col("filer_id") == col("highest")))
        .select(
            col("filer_id").cast("string").alias("a"),
            when(is_pair, col("lowest").cast("string"))
            .otherwise(col("accession_number"))
            .alias("b"),
            when(is_pair, 2).otherwise(1).alias("length"),
        )
    )
    registered_filers = (
        filers.select(parse_cik(col("cik")).alias("source"))
        .dropna()
        .withColumn("node", col("source").cast("string"))
    )
    return (
        find_nearest_sources(edges, registered_filers)
        .filter((col("distance") > 0) & ~col("node").contains("-"))
        .select(
            col("node").cast("bigint").alias("filer_id"),
            (col("distance") / 2).cast("int").alias("hops"),
            col("source").alias("nearest_filer_id"),
        )
    )
