"""Language identification with a recurrent network that classifies every byte of a text.

The network processes a text in consecutive windows, each bidirectionally, so memory does not grow
with text length. A document's probabilities are the mean of its per-byte probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_distinct,
    get,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from docketlake.llm import gru
from docketlake.llm.batches import map_chunks
from docketlake.llm.corpus import sanitized_text
from docketlake.operators.joins import lookup_join
from docketlake.operators.ordering import top_per_key
from docketlake.workspace import checkpoint_to_parquet

UNDETERMINED = "und"

_WINDOW_BYTES = 64
# Inference batch size, small enough that the arrays for one time step fit in the CPU cache.
_WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and network hyperparameters.

    Documents are sampled by text hash, up to ``documents_per_language`` per language and
    ``max_documents`` in total. Each sampled document contributes one excerpt.
    """

    documents_per_language: int = 1000
    max_documents: int = 100_000
    excerpt_chars: int = 512
    n_units: int = 16
    n_steps: int = 200
    windows_per_step: int = 96
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one label per language. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the mean-pooled language probabilities for each text in a binary array."""
        encoded_texts = texts.to_pylist()
        windows, text_indices = _split_into_windows(encoded_texts)
        totals = np.zeros((len(encoded_texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            byte_probs = gru.predict_position_probabilities(
                self.network, windows[batch].T.astype(np.intp, order="C")
            )
            np.add.at(totals, text_indices[batch], byte_probs.sum(1).T)
        pooled_probs = totals / np.maximum(
            totals.sum(1, keepdims=True), np.finfo(float).tiny
        )
        return pa.array(pooled_probs.tolist(), pa.list_(pa.float64()))


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters."""
    sample = _sample_by_language(docs.filter(col("lang").isNotNull()), config).collect()
    examples = sorted({(row["lang"], bytes(row["excerpt"])) for row in sample})
    if not examples:
        return LanguageModel((), None)

    languages, labels = np.unique(
        [language for language, _ in examples], return_inverse=True
    )
    windows, text_indices = _split_into_windows([excerpt for _, excerpt in examples])
    labels = labels[text_indices]
    balanced_weights = 1 / (np.bincount(labels)[labels] * len(languages))
    rng = np.random.default_rng(config.seed)
    sample_shape = (config.n_steps, config.windows_per_step)
    batch_indices = rng.choice(len(windows), sample_shape, p=balanced_weights)
    network = gru.train(
        gru.init_network(config.n_units, len(languages), rng),
        [(windows[indices].T, labels[indices]) for indices in batch_indices],
        config.learning_rate,
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using only the full ``text``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties resolve to the first language by name. No shuffle is performed; duplicate rows
    and other columns are preserved.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    text_bytes = when(_has_letter(), sanitized_text()).otherwise("").cast("binary")
    probs = map_chunks(
        docs.sparkSession, model.probabilities, text_bytes, "array<double>"
    )
    max_prob = array_max("score")
    language = get(
        lit(list(model.languages)), array_position("score", max_prob).cast("int") - 1
    )
    return docs.withColumn("score", probs).withColumns(
        {
            "lang_pred": when(max_prob > 0, language).otherwise(UNDETERMINED),
            "score": max_prob,
        }
    )


def _sample_by_language(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts per language, downsampling to about twice the quota to bound the window size.

    Duplicates share a hash, so the sampling rate is based on the distinct texts with a letter.
    """
    quota = config.documents_per_language
    valid_docs = labelled_docs.select("lang", "text").filter(_has_letter())
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    lang_counts = checkpoint_to_parquet(
        valid_docs.groupBy("lang").agg(count_distinct(text_hash).alias("count")),
        "languages",
    )
    start = text_hash % greatest(length("text") - config.excerpt_chars, lit(1)) + 1
    excerpt = substring("text", start.cast("int"), config.excerpt_chars).cast("binary")
    sampled = (
        lookup_join(valid_docs, lang_counts, ["lang"], spread_by=["text"])
        .filter(text_hash / 2.0**63 < 2 * quota / col("count"))
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .distinct()
    )
    ranked = top_per_key(sampled, ["lang"], ["draw"], quota, "place")
    return ranked.orderBy("place", "lang").limit(config.max_documents)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows, one per row, and the index of each window's source text."""
    lengths = np.array([len(text) for text in texts])
    n_windows = -(-lengths // _WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    window_indices = (
        np.arange(len(text_indices)) - (np.cumsum(n_windows) - n_windows)[text_indices]
    )
    remaining_bytes = lengths[text_indices] - window_indices * _WINDOW_BYTES
    windows = np.full((len(text_indices), _WINDOW_BYTES), gru.PADDING, np.int16)
    is_text = np.arange(_WINDOW_BYTES) < remaining_bytes[:, None]
    windows[is_text] = np.frombuffer(b"".join(texts), np.uint8)
    return windows, text_indices
