"""Re-identification audit for the unkeyed CIK mask, and the HMAC mask that replaces it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import BinaryType

from docketlake.functions.identifiers import (
    hmac_pads,
    keyed_mask,
    mask_cik,
    extract_submitter_id,
    unpadded_cik,
)
from docketlake.operators.curate import Mask, to_typed_rows
from docketlake.schemas import build_schema
from docketlake.sources.tables import create_local_dataframe

_HMAC_PADS_SCHEMA = build_schema(
    pads=build_schema(inner=BinaryType(), outer=BinaryType())
)


def audit_mask_leaks(curated: DataFrame, filers: DataFrame) -> DataFrame:
    """Count the masked rows per year whose filer can be re-identified.

    Checks two simple attacks: hashing the submitter ID in the accession number, and hashing the
    CIKs in the registry.
    """
    is_self_submitted = mask_cik(extract_submitter_id(col("accession_number"))) == col(
        "cik_masked"
    )
    filer_counts = (
        curated.groupBy("year", "cik_masked")
        .agg(count("*").alias("n"), count_if(is_self_submitted).alias("n_own"))
        .filter(col("cik_masked").isNotNull())
    )
    masked_registry = filers.select(
        mask_cik(col("cik")).alias("cik_masked"), lit(True).alias("registered")
    ).distinct()
    count_if_registered = when(col("registered"), col("n"))
    return (
        filer_counts.join(masked_registry, "cik_masked", "left")
        .groupBy("year")
        .agg(
            F.sum("n").alias("n_masked"),
            F.sum("n_own").alias("n_by_accession"),
            F.sum(count_if_registered.otherwise(0)).alias("n_by_registry"),
            F.sum(count_if_registered.otherwise(col("n_own"))).alias("n_recoverable"),
        )
    )


def create_keyed_mask(spark: SparkSession, secret_key: bytes) -> Mask:
    """Create an HMAC mask that cannot be recomputed without ``secret_key``.

    Literals appear in query plans and event logs, so the key material is stored in a single-row
    DataFrame and read through a scalar subquery.
    """
    return partial(
        keyed_mask,
        pads=create_local_dataframe(
            spark, [(hmac_pads(secret_key),)], _HMAC_PADS_SCHEMA
        ).scalar(),
    )


def build_mask_mapping(raw: DataFrame, new_mask: Mask) -> DataFrame:
    """Map each unkeyed mask in the curated table to its replacement, hashing once per filer."""
    cik = col("cik")
    return (
        to_typed_rows(raw)
        .filter(cik != "")
        .groupBy(unpadded_cik(cik).alias("cik"))
        .agg(count("*").alias("n_rows"))
        .select(
            mask_cik(cik).alias("cik_masked"),
            new_mask(cik).alias("cik_keyed"),
            "n_rows",
        )
    )
