"""Tests for matching obfuscated terms and training the toxicity lexicon. The insults are synthetic."""

import pytest

from docketlake.llm import queries
from docketlake.llm.folding import fold
from docketlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.expected import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "n_matches"),
    [
        ("Idiot!", 1),
        ("idiot,idiot###idiot", 3),
        ("1d10t $tup1d l0s3r 1oser", 4),
        ("іdіоt ΜΟRON ｓｃｕｍ 𝐭𝐫𝐚𝐬𝐡", 4),
        ("mo\u200bro\u00adn", 1),
        ("shut -- \n up", 1),
        ("oxymoron scumble", 0),
        ("the Trash-Can is idiot proof", 0),
        ("trash can trash", 1),
        ("order 10537 or 10537x", 0),
    ],
)
def test_matches_whole_normalized_words_and_skips_exceptions(text, n_matches):
    assert len(list(ToxicityModel().matches(fold(text)))) == n_matches


def test_each_word_matches_only_its_most_specific_term():
    model = ToxicityModel(
        {"zorg*": 1.0, "zorga*": 1.0, "zorgas": 1.0}, ("zorgas pond",)
    )
    folded = fold("Z0RGon zorgan zorgas azorg zorgas pond zorg")
    matches = [
        (term, folded.text[start:end]) for term, start, end in model.matches(folded)
    ]
    assert matches == [
        ("zorg*", "zorgon"),
        ("zorga*", "zorgan"),
        ("zorgas", "zorgas"),
        ("zorg*", "zorg"),
    ]


def test_scores_increase_with_match_density_over_full_text(spark):
    filler = generate_text(100, seed=1)
    text_with_toxic_suffix = f"{filler * 4000} {'idiot ' * 20_000}"
    ranked_texts = [
        filler,
        f"{filler * 50} idiot",
        f"{filler} idiot",
        text_with_toxic_suffix,
    ]
    scored_df = score_toxicity(
        documents(spark, [*ranked_texts, *EDGE_CASE_TEXTS]), ToxicityModel()
    )
    scores = [
        score for _, score in sorted(scored_df.select("doc_id", "score").collect())
    ]
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] <= 1
    assert set(scores[4:]) == {scores[0]}


def test_drop_toxic_leaves_clean_rows_unchanged(spark):
    docs = with_conflicting_columns(
        documents(spark, ["stupid idiot", "fine", "fine", None], ids=[1, 1, 1, None])
    )
    assert to_multiset(drop_toxic(docs, ToxicityModel())) == to_multiset(
        docs.collect()[1:]
    )
    assert drop_toxic(docs.limit(0), ToxicityModel({}, ())).collect() == []


def test_learns_terms_from_labels_but_not_from_near_duplicates(spark):
    clean_texts = [f"{generate_text(60, seed=n)} clown" for n in range(200)]
    toxic_texts = [
        f"{generate_text(30, seed=n)} zorg {generate_text(30, seed=-n)} blib"
        for n in range(200, 230)
    ]
    near_duplicates = [
        replace_random_words(toxic_texts[0], 1, seed=n) for n in range(100)
    ]
    labels_df = make_labels_df(
        spark, [*((n, int(n >= 200)) for n in range(330)), (None, 1), (3, None)]
    )

    model = fit_toxicity(
        documents(spark, [*clean_texts, *toxic_texts, *near_duplicates, None]),
        labels_df,
    )

    learned_terms = model.folded_weights.keys() - ToxicityModel().folded_weights.keys()
    assert learned_terms == set(fold("zorg blib").text.split())
    unseen_texts = [
        f"{generate_text(60, seed=999)} {words}"
        for words in ("Z0RG blib", "clown clown", "")
    ]
    assert to_multiset(
        drop_toxic(documents(spark, unseen_texts), model).select("doc_id")
    ) == to_multiset([(1,), (2,)])


def test_learns_shared_stem_from_variants_seen_once(spark):
    def generate_toxic_text(seed):
        variants = [
            f"zorgwub{suffix}"
            for suffix in generate_text(3, seed, letters="pqvxyk").split()
        ]
        return " ".join(
            f"{generate_text(15, seed=seed * 3 + n)} {variant}"
            for n, variant in enumerate(variants)
        )

    texts = [
        *(generate_text(50, seed=-n) for n in range(100)),
        *map(generate_toxic_text, range(100, 105)),
    ]
    labels_df = make_labels_df(spark, ((n, int(n >= 100)) for n in range(105)))

    model = fit_toxicity(documents(spark, texts), labels_df)

    assert model.folded_weights.keys() - ToxicityModel().folded_weights.keys() == {
        "zorgwub*"
    }
    unseen_df = documents(
        spark,
        [
            generate_toxic_text(999),
            f"{generate_text(20, seed=999)} zorgwa zorgwe zorgwo",
        ],
    )
    assert to_multiset(drop_toxic(unseen_df, model).select("doc_id")) == to_multiset(
        [(1,)]
    )


def test_falls_back_to_default_model_without_labels(spark):
    model = fit_toxicity(documents(spark, ["idiot"]), make_labels_df(spark, []))
    default_model = ToxicityModel()
    assert model.folded_weights == default_model.folded_weights
    assert (model.intercept, model.slope) == (
        default_model.intercept,
        default_model.slope,
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    query_corpus(sample_tables, f"COPY documents TO '{tmp_path}/documents.parquet'")
    spark.read.parquet(f"{sample_tables}/labels.parquet").selectExpr(
        "doc_id", "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    flipped_labels_model = queries.train_toxicity_model(spark, str(tmp_path))
    assert flipped_labels_model == queries.train_toxicity_model(spark, sample_tables)


def test_held_out_precision_and_recall_with_small_training_set(spark, sample_tables):
    true_labels = dict(query_corpus(sample_tables, "SELECT doc_id, toxic FROM labels"))
    rows = queries.compute_toxicity_scores(spark, sample_tables).collect()
    confusion_matrix = to_multiset(
        (true_labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_held_out_precision_and_recall(spark, large_tables):
    true_labels = dict(query_corpus(large_tables, "SELECT doc_id, toxic FROM labels"))
    rows = queries.compute_toxicity_scores(spark, large_tables).collect()
    confusion_matrix = to_multiset(
        (true_labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert [(len(rows),)] == query_corpus(
        large_tables, "SELECT count(*) FROM documents"
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
