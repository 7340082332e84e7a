"""Tests that each pipeline stage takes effect, keeps clean documents and handles edge cases."""

import random

import pytest

import corpus_pipeline
from barloom.sources.scratch import materialize
from tests.llm.support import CLASHING_COLUMNS, table, with_clashing_columns, words
from tests.support import make_df, collect_rows

pytestmark = pytest.mark.concurrent

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize(stage(spark, docs, ""))
        results[name] = docs.toArrow()
    return results


def test_stages_filter_deduplicate_and_redact_documents(spark):
    rng = random.Random(0)
    alphabets = {"en": "aeghrst", "fr": "ilmnoué"}
    langs = ["en", "fr"] * 15
    clean_texts = [
        " ".join(words(rng, 80 if n else 30_000, alphabets[langs[n]]))
        for n in range(30)
    ]
    rows = [
        (n, f"{text}\nPage {n} of 30", langs[n], f"s{n % 7}")
        for n, text in enumerate(clean_texts)
    ]
    rows += [
        rows[5],
        (30, None),
        (31, "", "en"),
        (32, "1 + 2", "en"),
        (33, "Page 4 of 30", "en"),
    ]
    rows += [
        (34, f"{clean_texts[2]} tag"),
        (None, " ".join(words(rng, 80, alphabets["fr"]))),
    ]
    # The token is a dummy value, not a real credential.
    secret_prefix = " ".join(words(rng, 80, alphabets["en"])) + " token="
    docs = with_clashing_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, (35, secret_prefix + "madeup")])
    )

    results = run_stages(spark, docs)
    ids_by_stage = {
        name: set(result["doc_id"].to_pylist()) for name, result in results.items()
    }
    assert ids_by_stage["language_id"] - {33} == {*range(30), 34, 35, None}
    assert ids_by_stage["line_dedup"] == {*range(30), 34, 35, None}
    assert (
        ids_by_stage["near_duplicates"] == ids_by_stage["packing"] == {*range(30), 35}
    )
    expected = {**dict(enumerate(clean_texts)), 35: secret_prefix + "[SECRET]"}
    assert collect_rows(
        results["secret_scan"], "doc_id", "text", "lang", "n_chars", *CLASHING_COLUMNS
    ) == [
        (n, text, [*langs, *["en"] * 6][n], len(text), *CLASHING_COLUMNS)
        for n, text in expected.items()
    ]


def test_handles_empty_input(spark):
    assert not any(
        map(len, run_stages(spark, make_df(spark, DOCUMENT_SCHEMA, [])).values())
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_rows_with_null_or_blank_text(spark, name):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(1, None), (2, ""), (3, " \n")])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert collect_rows(result_df, "doc_id") == [(1,), (2,), (3,)]


def test_pipeline_deduplicates_and_retains_most_sample_documents(spark, sample_dir):
    texts = dict(collect_rows(table(sample_dir, "documents"), "doc_id", "text"))
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(corpus_pipeline.run(spark, sample_dir), "doc_id")
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.8 * len(texts)
    )
