"""Detect and redact credentials with a trigram index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The index stores those trigrams'
postings as bitmaps over blocks of 64 ids, so frequent trigrams are distributed across all tasks
and queries are evaluated with bitwise operations. Each pattern then runs only on its candidate
documents; a rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_list,
    concat,
    decode,
    encode,
    explode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from docketlake.functions.arrays import let, running_totals
from docketlake.llm.corpus import sanitized_text
from docketlake.llm.trigrams import MATCH_ALL, Query, build_trigram_query
from docketlake.operators.joins import lookup_join
from docketlake.workspace import checkpoint_to_parquet


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex ``pattern`` that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose ``group`` has fewer than ``min_length``
    characters are dropped after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic secrets: values assigned to credential-like names, access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{6,128}@"),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
REDACTION_MARKER = "[REDACTED]"

_BLOCK_BITS = 6
# Prepended to each UTF-32 segment before decoding, so a U+FEFF in the text is not read as a BOM.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add or replace ``spans``: the (kind, start, end) of every secret in the full ``text``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then rule. A null or empty text has no spans. Rows with null or duplicate ids share postings,
    but each is verified against its own text. Other columns are preserved.
    """
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.columns if name != "spans"
    ]
    return _scan_documents(docs, rules).select(*passthrough_cols, "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlapping or adjacent spans.

    Null texts, texts without secrets and all other columns are unchanged.
    """
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _redact_spans(text, spans, marker)).otherwise(text)
    row = col("row").withField("text", redacted)
    return _scan_documents(docs, rules).select(row.alias("row")).select("row.*")


def build_trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Build a ``postings`` bitmap of matching documents per ``trigram`` and ``block`` of ids."""
    matched_trigrams = [
        when(col("lowered").contains(trigram), trigram) for trigram in trigrams
    ]
    return (
        docs.select(
            _posting_block(), _posting_bit(), lower(sanitized_text()).alias("lowered")
        )
        .select("block", "bit", explode(array(*matched_trigrams)).alias("trigram"))
        .filter("trigram IS NOT NULL")
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("postings"))
    )


def search_index(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a candidate bitmap column per query name."""

    def get_postings(trigram: str) -> Column:
        return zeroifnull(try_element_at("postings", lit(trigram)))

    intersect = partial(reduce, lambda acc, bitmap: acc.bitwiseAND(bitmap))
    union = partial(reduce, lambda acc, bitmap: acc.bitwiseOR(bitmap))
    bitmaps = [
        query.evaluate(get_postings, intersect, union).alias(name)
        for name, query in queries.items()
    ]
    postings_by_trigram = map_from_entries(collect_list(struct("trigram", "postings")))
    return (
        index.groupBy("block")
        .agg(postings_by_trigram.alias("postings"))
        .select("block", *bitmaps)
        .filter(union(map(col, queries)) != 0)
    )


def _posting_block() -> Column:
    return shiftright(zeroifnull("doc_id").cast("bigint"), _BLOCK_BITS).alias("block")


def _posting_bit() -> Column:
    bit_index = pmod(zeroifnull("doc_id"), lit(1 << _BLOCK_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index).alias("bit")


def _scan_documents(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each input record as a ``row`` struct, along with its secret ``spans``."""
    queries = {
        f"rule_{order}": build_trigram_query(rule.pattern)
        for order, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    df = docs.select(struct("*").alias("row"), _posting_block(), _posting_bit())
    if index_queries:
        trigrams = sorted(
            set().union(*(query.trigrams() for query in index_queries.values()))
        )
        candidates = checkpoint_to_parquet(
            search_index(build_trigram_index(docs, trigrams), index_queries),
            "candidates",
        )
        df = lookup_join(df, candidates, ["block"], spread_by=["bit"])

    def is_candidate(name: str) -> Column:
        return (
            col(name).bitwiseAND(col("bit")) != 0
            if name in index_queries
            else lit(True)
        )

    text = col("text")
    spans_per_rule = [
        when(
            is_candidate(name) & text.rlike(rule.pattern),
            _find_rule_spans(text, rule, order),
        )
        for order, (name, rule) in enumerate(zip(queries, rules, strict=True))
    ]
    sorted_spans = sort_array(flatten(array_compact(array(*spans_per_rule))))
    fields = ("kind", "start", "end")
    spans = transform(
        sorted_spans, lambda span: struct(*(span[f].alias(f) for f in fields))
    )
    return df.withColumn("text", col("row.text")).select("row", spans.alias("spans"))


def _find_rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Return the spans matching ``rule``. End offsets are running sums of gap and match lengths."""

    def get_match_lengths(group: int) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(matches, lambda match: length(match))

    def build_span(match: Column) -> Column:
        return struct(
            (match["end"] - match["size"]).alias("start"),
            lit(order).alias("order"),
            lit(rule.kind).alias("kind"),
            match["end"].alias("end"),
        )

    def compute_spans(lengths: Column) -> Column:
        deltas = zip_with(
            split(text, rule.pattern), lengths, lambda gap, n: length(gap) + n
        )
        matches = arrays_zip(
            running_totals(deltas).alias("end"),
            lengths.alias("size"),
            (get_match_lengths(rule.group) if rule.group else lengths).alias("judged"),
        )
        return transform(
            F.filter(matches, lambda m: m["judged"] >= rule.min_length), build_span
        )

    return let(get_match_lengths(0), compute_spans)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace ``spans`` with ``marker``, slicing in UTF-32 for constant-time code point access."""
    running_max_end = running_totals(spans["end"], greatest)
    gaps = arrays_zip(
        array_prepend(running_max_end, 0).alias("start"),
        array_append(spans["start"], length(text)).alias("end"),
    )
    unredacted_ranges = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )

    def build_redacted_text(utf32: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            segment = substring(
                utf32, gap["start"] * 4 + 1, (gap["end"] - gap["start"]) * 4
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        return array_join(transform(unredacted_ranges, decode_segment), marker)

    return let(encode(make_valid_utf8(text), "UTF-32"), build_redacted_text)
