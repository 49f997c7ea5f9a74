"""Queries that run each operator on a full table in a directory, using production parameters.

Queries that tokenize take the directory of vocabulary files, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from docketlake.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    secret_scan,
    top_k,
    toxicity,
    url_filter,
)
from docketlake.llm.corpus import is_held_out, read_corpus_table
from docketlake.llm.token_counts import count_tokens
from docketlake.llm.url_filter import ALLOW, BLOCK, ListedRule

URL_RULES = (
    ListedRule(ALLOW, "org"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)
# Hostname keywords that indicate gambling, drugs, pornography or advertising.
SPAM_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "porn",
    "xxx",
    "ads",
    "adserver",
)
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, c.vector) DESC, c.vec_id
       )::INTEGER AS rank,
       c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
FROM usable q JOIN usable c ON q.vec_id != c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def classify_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the URL filter verdict for each page.

    Pages are unlabelled. For rule mining, a URL is labelled 'block' if its host contains a spam
    keyword, and otherwise with the verdict of its matching listed rule, if any.
    """
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    spam_tokens = lit([f"host:{word}" for word in SPAM_HOST_WORDS])
    is_spam = arrays_overlap(url_filter.url_tokens(col("url")), spam_tokens)
    label = when(is_spam, BLOCK).otherwise(col("verdict"))
    labelled_pages = url_filter.apply_listed_rules(pages, URL_RULES).withColumn(
        "verdict", label
    )
    mined_rules = url_filter.mine_rules(labelled_pages)
    return url_filter.classify_urls(pages, URL_RULES, mined_rules).drop("url")


def find_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(_read_documents(spark, tables_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def train_toxicity_model(
    spark: SparkSession, tables_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    train_labels = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(_read_documents(spark, tables_dir), train_labels)


def compute_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    return toxicity.score_toxicity(
        _read_documents(spark, tables_dir), train_toxicity_model(spark, tables_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(
        _vocabulary_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    return byte_bpe.decode(
        byte_bpe.encode(_read_documents(spark, tables_dir), ranks), ranks
    ).select(
        "doc_id",
        byte_bpe.count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def compute_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer_file = _vocabulary_file(tokenizer_dir, "word_bpe_49k.json")
    return count_tokens(
        _read_documents(spark, tables_dir), tokenizer_file, TOKEN_LIMIT
    ).drop("text")


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not held out."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_duplicate_groups(_read_documents(spark, tables_dir))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.find_near_duplicate_groups(_read_documents(spark, tables_dir))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings").select(
        "vec_id", top_k.quantise(col("embedding"), scale=256).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def pack_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's sequence id and offset."""
    pieces = build_checksummed_pieces(_read_documents(spark, tables_dir), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split ``docs`` into pieces, each with its token ids and their CRC32 checksum."""
    tokenizer_file = _vocabulary_file(tokenizer_dir, "byte_bpe_50k.json")
    return packing.split_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")


def _vocabulary_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
