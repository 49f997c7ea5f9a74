"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on folded text.

The weights of matches outside exception phrases are summed and divided by the text length, and a
logistic function maps that density to a score. Training on labelled documents extends the
lexicon, refits its weights and calibrates the logistic function. It also adds stems, which pool
evidence across word forms that are individually too rare.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log,
    size,
    split,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh32_intdigest

from docketlake.llm.batches import map_chunks
from docketlake.llm.corpus import sanitized_text
from docketlake.llm.folding import FoldedText, fold
from docketlake.workspace import checkpoint_to_parquet

# Common English insults and their prior weights, before any training.
SEED_LEXICON = {
    **dict.fromkeys(
        "asshole bastard bitch cretin dumbass fuck fucking halfwit idiot idiotic idiots imbecile "
        "loser losers moron morons scum scumbag shithead".split(),
        1.0,
    ),
    **dict.fromkeys(
        "clown disgusting dumb jerk pathetic stupid trash vile worthless".split(), 0.8
    ),
    **dict.fromkeys(["go to hell", "kill yourself", "piece of shit", "shut up"], 1.0),
}

# Harmless phrases that contain a lexicon term.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

THRESHOLD = 0.3
# Suffix that marks a term as a stem, which matches any word with that prefix.
WILDCARD = "*"

# Added to every word count so that a single match does not dominate a short text's score.
_LENGTH_SMOOTHING = 50
# Number of characters on each side of a match that identify its context.
_CONTEXT_CHARS = 12
# Prior strength: a seed weight counts as this many labelled contexts.
_SEED_CONTEXTS = 4
# Strength of the L2 penalty that shrinks the intercept and slope towards their initial values.
_CALIBRATION_REGULARISATION = 1.0
# Prefix lengths used to generate candidate stems.
_STEM_LENGTHS = (5, 6, 7, 8)
_CONTEXTS_TYPE = pa.list_(pa.struct({"term": pa.string(), "context": pa.int64()}))


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of words, stems and phrases, with exceptions and logistic coefficients."""

    weights: Mapping[str, float] = field(default_factory=SEED_LEXICON.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -5.0
    slope: float = 6.0

    @cached_property
    def folded_weights(self) -> dict[str, float]:
        """Lexicon weights keyed by the folded form used for matching."""
        return {
            fold(term).text.strip() + (WILDCARD if _is_stem(term) else ""): weight
            for term, weight in self.weights.items()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each pattern to (length, term), where term is None for exceptions."""
        terms = {
            f" {t[:-1]}" if _is_stem(t) else f" {t} ": t for t in self.folded_weights
        }
        exceptions = dict.fromkeys(fold(phrase).text for phrase in self.exceptions)
        automaton = ahocorasick.Automaton()
        for pattern, term in (terms | exceptions).items():
            automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton

    def matches(self, folded: FoldedText) -> Iterator[tuple[str, int, int]]:
        """Yield (term, start, end) for whole-word matches outside numbers and exception phrases.

        Each word matches once: as an exact term if there is one, otherwise as its longest stem.
        """
        hits = self._automaton.iter(folded.text) if len(self._automaton) else ()
        scorable_mask = folded.was_letter.copy()
        terms_by_span = {}
        for last_idx, (length, term) in hits:
            start = last_idx - length + 2
            end = folded.text.index(" ", last_idx)
            if term is None:
                scorable_mask[start:end] = False
            else:
                terms_by_span[start, end] = term
        for (start, end), term in terms_by_span.items():
            if scorable_mask[start:end].any():
                yield term, start, end

    def densities(self, texts: pa.Array) -> pa.Array:
        """Return each text's matched weight per hundred words, with length smoothing."""
        weights = self.folded_weights
        return pa.array(
            [
                100
                * sum(weights[term] for term, _, _ in self.matches(folded))
                / (folded.n_words + _LENGTH_SMOOTHING)
                for folded in map(fold, texts.to_pylist())
            ],
            pa.float64(),
        )

    def contexts(self, texts: pa.Array) -> pa.Array:
        """Return (term, context hash) for the last occurrence of each matched word in each text."""

        def extract_contexts(folded: FoldedText) -> list[tuple[str, int]]:
            contexts_by_word = {}
            for term, start, end in self.matches(folded):
                context = folded.text[
                    max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS
                ]
                contexts_by_word[folded.text[start:end]] = term, xxh32_intdigest(
                    context.encode()
                )
            return list(contexts_by_word.values())

        return pa.array(
            [extract_contexts(fold(t)) for t in texts.to_pylist()], _CONTEXTS_TYPE
        )


def _is_stem(term: str) -> bool:
    return term.endswith(WILDCARD)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit and thresholds for adding a word or stem to the lexicon.

    At least ``min_precision`` of a term's distinct contexts must be toxic, with a log-likelihood
    ratio of at least ``min_evidence`` nats against the base rate. Stems need ``min_stem_evidence``,
    since their forms may all come from one document. A term's total attribution must also reach
    ``min_blame``, where each toxic document splits an attribution of 1 among its matched words.
    Duplicate documents have identical contexts, so they count only once.
    """

    max_labelled: int = 50_000
    min_precision: float = 0.5
    min_evidence: float = 6.0
    min_stem_evidence: float = 12.0
    min_blame: float = 0.5

    def is_telling(
        self, term: Column, n_toxic: Column, n_all: Column, base_rate: float
    ) -> Column:
        """Run a binomial likelihood-ratio test of a term's precision against the base rate."""
        precision = n_toxic / n_all
        log_ratio = zeroifnull(n_toxic * log(precision / base_rate)) + zeroifnull(
            (n_all - n_toxic) * log((1 - precision) / (1 - base_rate))
        )
        is_stem = term.endswith(WILDCARD)
        min_log_ratio = when(is_stem, self.min_stem_evidence).otherwise(
            self.min_evidence
        )
        return (precision >= max(self.min_precision, base_rate)) & (
            log_ratio >= min_log_ratio
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 computed only from the full ``text``.

    Texts with no matches, including null and empty ones, get the model's lowest score. There is
    no shuffle, so duplicate rows and other columns are preserved.
    """
    density = map_chunks(docs.sparkSession, model.densities, sanitized_text(), "double")
    log_odds = model.intercept + model.slope * sqrt(density)
    return docs.withColumn("score", 1 / (1 + exp(-log_odds)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving the schema."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_model: ToxicityModel = ToxicityModel(),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Refit ``seed_model`` on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``config.max_labelled`` labels are sampled, by id hash. Null labels are ignored, and an
    id with conflicting labels is treated as toxic. With no labels, the seed model is returned.
    """
    sample = checkpoint_to_parquet(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_labelled),
        "labels",
    )
    base_rate = sample.agg((count_if("toxic") + 1) / (count("*") + 2)).first()[0]
    examples = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )

    is_candidate = config.is_telling(
        col("term"), F.sum("n_toxic"), F.sum("n_all"), base_rate
    )
    candidate_weights = dict.fromkeys(
        _find_candidate_terms(examples, is_candidate), 0.0
    )
    model = replace(seed_model, weights=candidate_weights | seed_model.folded_weights)
    is_significant = config.is_telling(
        col("term"), count_if("toxic"), count("*"), base_rate
    )
    weights = _fit_term_weights(
        examples, model, is_significant & (F.sum("blame") >= config.min_blame)
    )
    return _calibrate(replace(seed_model, weights=weights), examples)


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [" ".join(set(fold(t).text.split())) for t in texts.to_pylist()], pa.string()
    )


def _find_candidate_terms(examples: DataFrame, is_candidate: Column) -> list[str]:
    """Return words and stems that pass ``is_candidate`` on document counts, including duplicates.

    Among nested stems, the shortest is kept and extended to the longest common prefix of its forms
    in toxic documents.
    """
    words = map_chunks(examples.sparkSession, _distinct_words, col("text"), "string")
    stems = (
        when(F.length("word") >= n, concat(substring("word", 1, n), lit(WILDCARD)))
        for n in _STEM_LENGTHS
    )
    toxic_form = when(col("n_toxic") > 0, col("word"))
    stats = (
        examples.select("toxic", words.alias("words"))
        .select("toxic", explode(split("words", " ")).alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("n_toxic"), count("*").alias("n_all"))
        .withColumn("term", explode(array("word", *stems)))
        .filter("term != ''")
        .groupBy("term")
        .agg(F.min(toxic_form), F.max(toxic_form), is_candidate.alias("is_suspect"))
    )
    forms = {
        term: (first, last)
        for term, first, last, _ in stats.filter("is_suspect").collect()
    }
    return [term for term in forms if not _is_stem(term)] + [
        commonprefix(forms[stem]) + WILDCARD
        for stem in filter(_is_stem, forms)
        if not any(stem[:n] + WILDCARD in forms for n in range(len(stem) - 1))
    ]


def _fit_term_weights(
    examples: DataFrame, model: ToxicityModel, is_accepted: Column
) -> dict[str, float]:
    """Weight each term by its fraction of toxic contexts, smoothed towards its seed weight."""
    contexts_schema = "array<struct<term: string, context: bigint>>"
    contexts = map_chunks(
        examples.sparkSession, model.contexts, col("text"), contexts_schema
    )
    attribution = col("toxic").cast("int") / size("found")
    stats = (
        examples.select("toxic", contexts.alias("found"))
        .select("toxic", attribution.alias("blame"), inline("found"))
        .groupBy("term", "context", "toxic")
        .agg(F.min("blame").alias("blame"))
        .groupBy("term")
        .agg(count("*"), count_if("toxic"), is_accepted)
    )
    weights = {term: weight for term, weight in model.folded_weights.items() if weight}
    for term, n_all, n_toxic, accepted in stats.collect():
        if accepted or term in weights:
            pseudo_count = _SEED_CONTEXTS * weights.get(term, 0)
            weights[term] = (n_toxic + pseudo_count) / (n_all + _SEED_CONTEXTS)
    return weights


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression to the histogram of sqrt(density) using damped Newton steps."""
    density = map_chunks(examples.sparkSession, model.densities, col("text"), "double")
    histogram = (
        examples.select("toxic", F.round(sqrt(density), 2).alias("root"))
        .groupBy("root")
        .agg(count("*"), count_if("toxic"))
    )
    sqrt_densities, n_all, n_toxic = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    features = np.stack([np.ones_like(sqrt_densities), sqrt_densities])
    coefs = prior = np.array([model.intercept, model.slope])
    for _ in range(200):
        probs = (1 + np.tanh(coefs @ features / 2)) / 2
        gradient = features @ (
            n_all * probs - n_toxic
        ) + _CALIBRATION_REGULARISATION * (coefs - prior)
        hessian = (features * n_all * probs * (1 - probs)) @ features.T
        step = np.linalg.solve(
            hessian + _CALIBRATION_REGULARISATION * np.eye(2), gradient
        )
        coefs = coefs - step / (1 + np.abs(step).max())
    return replace(model, intercept=float(coefs[0]), slope=float(coefs[1]))
