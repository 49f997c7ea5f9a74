"""Tests that each pipeline stage removes only the data it targets. The secret is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from docketlake.workspace import checkpoint_to_parquet
from tests.llm.texts import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

TEXTS = {
    1: generate_text(200, seed=1),
    2: generate_text(200, seed=2),
    3: f"{generate_text(50, seed=3)} you stupid 1d10t, you m0r0n",
    4: generate_text(200, seed=1).replace(" ", "  "),
    5: replace_random_words(generate_text(200, seed=2), 1, seed=5),
    6: "log in with password=madeup123 today",
    7: None,
    8: "",
    None: generate_text(3000, seed=9),
}


def write_corpus(corpus_dir, texts):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(LABELS_SCHEMA.empty_table(), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [*TEXTS.items(), (2, TEXTS[2])])
    docs = input_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    rows_by_stage = {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = checkpoint_to_parquet(run_stage(spark, docs, corpus_dir), name)
        rows_by_stage[name] = sorted(docs.collect(), key=lambda row: row["doc_id"] or 0)

    ids_by_stage = {
        name: [row["doc_id"] for row in rows] for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["toxicity"] == [None, 1, 2, 2, 4, 5, 6, 7, 8]
    assert ids_by_stage["exact_dedup"] == [None, 2, 4, 5, 6, 7]
    assert (
        ids_by_stage["ngram_jaccard_join"]
        == ids_by_stage["secret_scans"]
        == [None, 2, 4, 6, 7]
    )
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["secret_scans"])
    redacted_texts = TEXTS | {6: "log in with [REDACTED] today"}
    for row in rows_by_stage["secret_scans"]:
        text = redacted_texts[row["doc_id"]]
        assert (row["text"], row["n_chars"]) == (text, len(text or ""))


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "apply", [corpus_pipeline.drop_copies, corpus_pipeline.redact_secrets]
)
def test_native_stages_use_no_python_udfs(spark, apply, monkeypatch):
    docs, plans = documents(spark, ["a", "a"]), []
    original_write = type(docs.write).parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(type(docs.write), "parquet", capture_plan_and_write)
    checkpoint_to_parquet(apply(spark, docs, ""), "result")
    assert len(plans) > 1
    assert not any(
        keyword in "".join(plans) for keyword in ("Python", "Arrow", "Pandas")
    )
