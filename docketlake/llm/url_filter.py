"""URL filtering with listed rules and mined association rules, using only built-in Spark functions.

A short list of host and path rules takes precedence. The remaining URLs are classified by
association rules: token itemsets mined from labelled URLs with FP-growth that meet the support
and confidence thresholds.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from docketlake.operators.joins import lookup_join
from docketlake.operators.ordering import first_per_key
from docketlake.workspace import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class ListedRule:
    """A ``verdict`` for a ``host`` and its subdomains, applied to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PruningThresholds:
    """Minimum support (fraction and count of labelled URLs) and confidence for a mined rule."""

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.95


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens from the host, path and query, such as ``host:casino``."""

    def tokenize(name: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def apply_listed_rules(pages: DataFrame, rules: Sequence[ListedRule]) -> DataFrame:
    """Add or replace ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``.

    Ties go to the rule listed first; ``rule`` and ``verdict`` are null if none matches. A ``url``
    that is null or lacks ``://`` gets an empty host and path. No shuffle is required.
    """
    host, path = col("host"), col("path")

    def matches(rule: ListedRule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    ordered = sorted(rules, key=lambda rule: -len(str(rule)))
    null = lit(None).cast("string")
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return parsed.withColumns(
        {
            "rule": coalesce(
                *(when(matches(rule), str(rule)) for rule in ordered), null
            ),
            "verdict": coalesce(
                *(when(matches(rule), rule.verdict) for rule in ordered), null
            ),
        }
    )


def mine_rules(
    labelled: DataFrame, thresholds: PruningThresholds = PruningThresholds()
) -> DataFrame:
    """Mine rules (antecedent, verdict, support, confidence) from all (url, verdict) rows.

    Rows with a null verdict are ignored, and rows are not deduplicated. A rule that only adds
    tokens to another with the same verdict is pruned. With no labels, the result is empty.

    As in FP-growth, itemsets are extended from the conditional pattern bases of whole URLs, one
    token per pass. An itemset is extended only while it can still produce a rule, whereas
    ``pyspark.ml`` would enumerate all 2^n subsets of a frequent URL with n tokens.
    """
    examples = labelled.select(
        url_tokens(col("url")).alias("tokens"), "verdict"
    ).dropna()
    root_columns = {"prefix": array().cast("array<string>"), "count": lit(1)}
    paths = _merge_paths(examples.withColumns(root_columns))
    n_urls = paths.agg(F.sum("count")).first()[0] or 0
    min_count = max(thresholds.min_urls, thresholds.min_support * n_urls)

    itemsets = checkpoint_to_parquet(
        _find_frequent_itemsets(paths, min_count, thresholds.min_confidence),
        "token_sets",
    )
    rules = itemsets.filter("is_reliable")
    while not (frontier := itemsets.filter("NOT is_reliable")).isEmpty():
        paths = _build_conditional_pattern_bases(paths, frontier)
        candidates = _find_frequent_itemsets(
            paths, min_count, thresholds.min_confidence
        )
        itemsets = checkpoint_to_parquet(
            _prune_redundant_itemsets(candidates, frontier), "token_sets"
        )
        rules = rules.unionByName(itemsets.filter("is_reliable"))
    return checkpoint_to_parquet(
        rules.select("antecedent", "verdict", "support", "confidence"), "url_rules"
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify URLs with ``apply_listed_rules``, falling back to ``mined_rules`` if none matches.

    Matching mined rules are ranked by confidence, then support, then antecedent, and the top one
    is recorded in ``mined_rule``. Unmatched URLs, including nulls, are allowed. Each input row
    produces one output row, and columns with non-conflicting names are preserved.
    """
    classified = apply_listed_rules(pages, listed_rules)
    tokens = when(isnull("verdict"), url_tokens(col("url")))
    tokenized = classified.select(
        struct("*").alias("row"), tokens.alias("tokens"), "url"
    )
    matches = _join_matching_rules(tokenized.select("tokens").distinct(), mined_rules)
    precedence = [-col("confidence"), -col("support"), "antecedent"]
    best_matches = first_per_key(matches, ["tokens"], precedence)
    decisions = checkpoint_to_parquet(
        best_matches.select("tokens", "antecedent", "verdict"), "url_decisions"
    )
    output_row = (
        col("row")
        .withField("verdict", coalesce("row.verdict", "verdict", lit(ALLOW)))
        .withField("mined_rule", array_join(sort_array("antecedent"), " & "))
    )
    joined = lookup_join(tokenized, decisions, ["tokens"], spread_by=["url"])
    return joined.select(output_row.alias("row")).select("row.*")


def _merge_paths(paths: DataFrame) -> DataFrame:
    """Sum URL counts by ``prefix``, remaining ``tokens`` and ``verdict``, and add a ``path_id``."""
    merged = paths.groupBy("prefix", "tokens", "verdict").agg(
        F.sum("count").alias("count")
    )
    return checkpoint_to_parquet(
        merged.withColumn("path_id", monotonically_increasing_id()), "token_paths"
    )


def _explode_path_tokens(paths: DataFrame) -> DataFrame:
    """Explode paths to one row per ``token``, appending it to the prefix to form ``antecedent``."""
    exploded = paths.withColumn("token", explode("tokens")).drop("tokens")
    return exploded.withColumn("antecedent", concat("prefix", array("token")))


def _find_frequent_itemsets(
    paths: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Extend each prefix by one token and keep the (itemset, verdict) pairs with enough support."""
    itemset_window = Window.partitionBy("antecedent")
    n_matching = F.sum("support").over(itemset_window)
    support = col("support")
    is_top_verdict = row_number().over(itemset_window.orderBy(-support, "verdict")) == 1
    metrics = {
        "n_matching": n_matching,
        "n_wrong": n_matching - support,
        "confidence": support / n_matching,
        "is_reliable": is_top_verdict & (support / n_matching >= min_confidence),
    }
    counts = (
        _explode_path_tokens(paths)
        .groupBy("antecedent", "verdict")
        .agg(F.sum("count").alias("support"))
    )
    return counts.withColumns(metrics).filter(support >= min_count)


def _build_conditional_pattern_bases(
    paths: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Build each ``frontier`` itemset's pattern base from the more frequent tokens in its paths.

    This ordering generates every itemset only once, starting from its rarest token.
    """
    counts = frontier.select("antecedent", "n_matching").distinct()
    path_tokens = lookup_join(
        _explode_path_tokens(paths), counts, ["antecedent"], ["path_id"], "inner"
    )
    tokens_by_frequency = sort_array(collect_list(struct("n_matching", "token")))[
        "token"
    ]
    return _merge_paths(
        path_tokens.groupBy("path_id", "prefix", "verdict", "count")
        .agg(tokens_by_frequency.alias("tokens"))
        .select("*", posexplode("tokens").alias("at", "token"))
        .filter("at + 1 < size(tokens)")
        .withColumn("prefix", concat("prefix", array("token")))
        .withColumn("tokens", F.slice("tokens", col("at") + 2, size("tokens")))
    )


def _prune_redundant_itemsets(itemsets: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep ``itemsets`` whose immediate subsets are all in ``frontier`` and misclassify more URLs.

    A token that excludes no URL with a different verdict cannot improve confidence. The same
    holds in every superset, so none of them can be a minimal rule.
    """
    subsets = transform(
        "antecedent", lambda token: sort_array(array_except("antecedent", array(token)))
    )
    subset_errors = frontier.select(
        sort_array("antecedent").alias("subset"),
        "verdict",
        col("n_wrong").alias("was_wrong"),
    )
    exploded = itemsets.withColumn("subset", explode(subsets))
    return (
        lookup_join(
            exploded, subset_errors, ["subset", "verdict"], ["antecedent"], "inner"
        )
        .filter("n_wrong < was_wrong")
        .groupBy(*itemsets.columns)
        .count()
        .filter("count = size(antecedent)")
        .drop("count")
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``antecedent`` is a subset of the row's ``tokens``.

    The inverted index keys each rule on its first token only, which limits join fan-out.
    """
    index = rules.groupBy(col("antecedent")[0].alias("token")).agg(
        collect_list(struct(*rules.columns)).alias("rules")
    )
    exploded = df.withColumn("token", explode("tokens"))
    matches = F.filter(
        "rules", lambda r: size(array_except(r["antecedent"], "tokens")) == 0
    )
    joined = lookup_join(
        exploded,
        checkpoint_to_parquet(index, "rule_index"),
        ["token"],
        ["tokens"],
        "inner",
    )
    return joined.select(*df.columns, inline(matches))
