"""Expressions for parsing and masking filer IDs (CIKs) and parsing accession numbers."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, ltrim, sha2, substring, unhex, when

from docketlake.functions.text import fully_matches

# Block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def document_name(cik: Column) -> Column:
    """Return the file name of a filer's submissions document, or null for a null CIK."""
    return concat(lit("CIK"), cik, lit(".json"))


def unpadded_cik(cik: Column) -> Column:
    """Strip leading zeros from a CIK. Return '0' for all zeros and null for null or empty input."""
    text = cik.cast("string")
    digits = ltrim(text, lit("0"))
    return when(digits != "", digits).when(text != "", "0")


def parse_cik(cik: Column) -> Column:
    """Parse a CIK as a bigint, returning null unless it is one to ten ASCII digits."""
    return when(fully_matches(cik, "[0-9]{1,10}"), cik.try_cast("bigint"))


def extract_submitter_id(accession_number: Column) -> Column:
    """Extract the ten-digit prefix identifying the submitter, who may be the filer's agent."""
    return when(
        accession_number.rlike(r"\A[0-9]{10}"), substring(accession_number, 1, 10)
    )


def mask_cik(cik: Column) -> Column:
    """Return the SHA-256 hex digest of the unpadded CIK, so padding does not affect the mask.

    This is pseudonymization, not anonymization: a ten-digit ID can be brute-forced. Where that
    matters, use ``keyed_mask``.
    """
    return sha2(unpadded_cik(cik), 256)


def hmac_pads(key: bytes) -> dict[str, bytes]:
    """Derive the ``inner`` and ``outer`` key blocks for ``keyed_mask``. Treat them as secrets."""
    if not key:
        raise ValueError("The mask key must not be empty")
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    block = key.ljust(_BLOCK_BYTES, b"\0")
    return {
        "inner": bytes(byte ^ _INNER_PAD for byte in block),
        "outer": bytes(byte ^ _OUTER_PAD for byte in block),
    }


def keyed_mask(cik: Column, pads: Column) -> Column:
    """Return the hex HMAC-SHA-256 of the unpadded CIK. ``pads`` is a struct of ``hmac_pads``."""
    inner_digest = sha2(concat(pads["inner"], unpadded_cik(cik).cast("binary")), 256)
    return sha2(concat(pads["outer"], unhex(inner_digest)), 256)
