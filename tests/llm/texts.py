"""Helpers for building and querying small test corpora. All texts defined here are synthetic."""

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "It's  they're   we'LL\n\n\nend \n x  ",
    "ΟΔΟΣ İstanbul ǅ ß ẞ ﬁ Ｆｕｌｌ",
    "e\u0301 é \u0301a\u00a0b\u2003c\u0085d\x1ce\x1f f\u200bg\ufeffh",
    "数字１２３ と 한국어 ١٢٣ ½ 📎👩‍👩‍👧 \U0001d54f",
    "a\u0558's b\u088f1 \U000323b0'll",
    "before<|endoftext|>after  <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "nul\x00byte 12345678901234567890 !!!???...",
    "a" * 5001,
    "ab" * 3000 + " " * 3000 + "\n" * 100,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_id block bit score ids spans count name size value doc level length rank tokens "
    "digest n_tokens decoded kept piece bucket verdict token"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def generate_text(n_words: int, seed: int, letters: str = "etaonsrhdcumf") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_words: int, seed: int) -> str:
    """Return ``text`` with ``n_words`` randomly chosen words replaced by random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_words):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def query_corpus(corpus_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB statement against the Parquet tables in ``corpus_dir`` and return its rows."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection.execute(sql).fetchall()


def load_document_texts(corpus_dir: str) -> dict[int, str]:
    return dict(
        query_corpus(corpus_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
