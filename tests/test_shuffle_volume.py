"""Tests that rows which cannot affect a result are not shuffled. All filings are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import xxhash64

from docketlake.operators import joins
from docketlake.operators.curate import create_tickers_df
from docketlake.operators.history import find_filing_corrections
from docketlake.operators.name_matching import suggest_ticker_matches
from docketlake.plans import curated_zone
from docketlake.session import isolated_session
from tests.expected import to_multiset
from tests.rows import make_filing, make_dataframe
from tests.work import recorded_work

N_FILINGS = 3000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session in which every table exceeds the broadcast join threshold."""
    no_broadcast_session = isolated_session(spark)
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return no_broadcast_session


@pytest.fixture
def filings(session):
    originals = [
        make_filing(record_id, accession_number=f"a-{record_id}")
        for record_id in range(N_FILINGS)
    ]
    correction = make_filing(N_FILINGS, accession_number="a-7", company="Birch Bank")
    return make_dataframe(session, "filings", [*originals, correction])


def test_correction_detection_skips_filings_fetched_once(session, filings):
    with recorded_work(session) as metrics:
        corrections = find_filing_corrections(filings).collect()
    assert corrections == [(N_FILINGS, "company", "a-7", 7, "Alder Bank", "Birch Bank")]
    assert metrics.rows_shuffled < 1.1 * N_FILINGS


@pytest.mark.parametrize("most_words", [1, 7, 1000])
def test_saturated_bloom_filter_has_no_false_negatives(
    session, monkeypatch, most_words
):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", most_words)
    input_df = session.range(3000)
    keys_df = session.range(0, 3000, 3)
    filtered_df = joins.apply_bloom_filter(
        input_df, xxhash64("id"), keys_df.select(xxhash64("id"))
    )
    assert to_multiset(filtered_df.filter("id % 3 = 0")) == to_multiset(keys_df)


def test_probes_for_dissimilar_names_are_not_shuffled(session):
    rng = random.Random(5)
    names = ["".join(rng.choices(string.ascii_lowercase, k=20)) for _ in range(500)]
    filings_df = make_dataframe(
        session, "filings", [make_filing(1, company=n) for n in [*names, "Alder Bnak"]]
    )
    with recorded_work(session) as metrics:
        matches = to_multiset(
            suggest_ticker_matches(
                filings_df, create_tickers_df(session, {"Alder Bank": "ALD"})
            )
        )
    unmatched = [(name, 1, None, None, None) for name in names]
    assert matches == to_multiset(
        [*unmatched, ("Alder Bnak", 1, "Alder Bank", "ALD", 2)]
    )
    assert metrics.rows_shuffled < 10 * len(names)


def test_merge_write_and_shuffle_volume_scale_with_batch_size(session, filings, lake):
    tickers_df = create_tickers_df(session)
    with recorded_work(session) as initial_metrics:
        assert curated_zone.merge_batch(filings, tickers_df, lake) == N_FILINGS
    stale_filing = make_filing(8, accession_number="a-7", company="Cedar Bank")
    new_filing = make_filing(
        9000, accession_number="b-1", company="Dogwood Bank", filing_date="2023-01-05"
    )
    with recorded_work(session) as incremental_metrics:
        curated_zone.merge_batch(
            make_dataframe(session, "filings", [stale_filing, new_filing]),
            tickers_df,
            lake,
        )

    company_counts = to_multiset(lake.curated.read(session).select("company"))
    assert company_counts == {
        ("Alder Bank",): N_FILINGS - 1,
        ("Birch Bank",): 1,
        ("Dogwood Bank",): 1,
    }
    assert initial_metrics.rows_written < 2.1 * N_FILINGS
    assert incremental_metrics.rows_shuffled < 0.1 * N_FILINGS
