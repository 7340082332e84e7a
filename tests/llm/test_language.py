"""Test language identification on held-out documents, closely related languages and edge cases."""

import random
import zlib

import numpy as np
import pytest

from barloom.llm import language, queries
from tests.llm.support import (
    CLASHING_COLUMNS,
    TEXT_SCHEMA,
    table,
    make_text_df,
    with_clashing_columns,
    words,
)
from tests.support import make_df, get_physical_plan, collect_rows

pytestmark = pytest.mark.concurrent

LABELLED_SCHEMA = "text STRING, lang STRING"

# Synthetic languages with real language codes. Related languages differ by a single letter.
ALPHABETS = {
    "da": "aeklrstæ",
    "sv": "aeklrstä",
    "no": "aeklrstå",
    "es": "imnopuñ",
    "xx": "bcdfgh",
}


def make_sentences(seed, n_per_language, n_words):
    rng = random.Random(seed)
    return [
        (" ".join(words(rng, n_words, letters)), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "da"), ("12 34", "zz"), ("some text", None)]
    return language.fit_language_model(
        make_df(spark, LABELLED_SCHEMA, make_sentences(0, 40, 40) + invalid_rows)
    )


def test_accuracy_on_held_out_documents(spark, large_dir):
    labels = dict(collect_rows(table(large_dir, "documents"), "doc_id", "lang"))
    actual = collect_rows(queries.document_languages(spark, large_dir))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    ]
    assert all(0 <= row[3] <= 1 for row in actual)
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in actual if held_out]
        )
        > 0.995
    )
    assert np.mean([row[3] >= 0.5 for row in actual]) > 0.998


def test_distinguishes_languages_within_a_family(model):
    assert model.between.classes == ("Germanic", "Romance", "xx")
    assert model.within["Germanic"].weights.shape == (1 << language.FEATURE_BITS, 3)
    unseen_texts, labels = zip(*make_sentences(1, 50, 8))
    assert np.mean(model.predict(unseen_texts)[0] == np.array(labels)) > 0.97


def test_prediction_uses_full_text(model):
    rng = random.Random(2)
    text = " ".join(
        words(rng, 2000, ALPHABETS["da"]) + words(rng, 200_000, ALPHABETS["es"])
    )
    assert model.predict([text])[0] == ["es"]


def test_identification_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 3 ½ 😀"), *[(None, "MIÑO PUÑO ÑU!")] * 2]
    docs = with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    predictions_df = language.identify_language(docs, model)
    high_confidence = pytest.approx(1, abs=0.2)
    assert collect_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        *[(None, "es", high_confidence)] * 2,
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
    ]
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(predictions_df).count("judge(") == 1
    )
    assert (
        collect_rows(language.filter_by_language_score(docs, model))
        == [(*rows[-1], *CLASHING_COLUMNS, "es")] * 2
    )


def test_filters_out_unknown_script(spark, model):
    assert language.filter_by_language_score(
        make_text_df(spark, ["这是一段没有学过的文字"]), model
    ).isEmpty()


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = language.fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    predictions_df = language.identify_language(
        make_text_df(spark, ["text"]), empty_model
    )
    assert collect_rows(predictions_df) == [(0, "text", "und", 0.0)]
    assert language.identify_language(make_text_df(spark, []), empty_model).isEmpty()


def test_training_sample_ignores_row_order_and_duplicates(spark):
    rows = make_sentences(3, 30, 10)
    baseline_model, reordered_model = (
        language.fit_language_model(
            make_df(spark, LABELLED_SCHEMA, input_rows).repartition(n_partitions),
            max_rows=50,
        )
        for input_rows, n_partitions in ((rows, 1), (rows[::-1] + rows[:9] * 20, 5))
    )
    np.testing.assert_array_equal(
        baseline_model.between.weights, reordered_model.between.weights
    )
