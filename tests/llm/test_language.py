"""Tests for language identification on synthetic languages."""

import random

import numpy as np
import pytest

from rideshed.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
    spherical_k_means,
)
from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.support.compare import assert_rows_equal, collect_rows

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(3, 150), lang), lang)
        for doc_id in range(60)
        for lang in SYLLABLES
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *[rows[0]] * 90,
    ]
    return fit_language_model(
        documents(spark, rows + edge_case_rows, LABELLED_DOCS_SCHEMA),
        sample_per_language=30,
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert sorted(set(model.languages)) == sorted(SYLLABLES) and len(
        model.languages
    ) > 2 * len(SYLLABLES)
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1)


def test_identifies_and_accepts_unseen_texts_of_any_length(model):
    rng = random.Random(2)
    for language in SYLLABLES:
        for n_words in (3, 10, 100, 30_000):
            predicted, score, rejected, _ = model.predict(
                generate_text(rng, n_words, language).upper()
            )
            assert (predicted, rejected) == (language, False) and 0 < score <= 1


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    assert (
        model.predict(
            f"{generate_text(rng, 20, 'aa')} {'1 ' * 50_000} {generate_text(rng, 3000, 'cc')}"
        )[0]
        == "cc"
    )


@pytest.mark.parametrize(
    "text",
    ["Καλημέρα σας, τι κάνετε σήμερα το πρωί", "qxz jwpq fdgb wqxj pzfd gjqw bxdp"],
)
def test_rejects_out_of_distribution_text_but_reports_nearest_language(model, text):
    language, _, rejected, _ = model.predict(text)
    assert rejected and language in SYLLABLES


def test_handles_edge_case_rows(spark, model):
    known_language_row = (None, "kati moru sane hiyo")
    docs = documents(
        spark,
        [(1, None), (2, ""), (3, "42 ²!"), known_language_row, known_language_row],
    )
    actual = collect_rows(
        identify_languages(docs, model).select("lang_pred", "score", "rejected")
    )
    assert (
        actual[:3] == [("und", 0, True)] * 3
        and actual[3] == actual[4]
        and actual[3][0] == "aa"
    )
    assert_rows_equal(drop_rejected(docs, model), docs.filter("doc_id IS NULL"))


def test_model_fit_on_empty_input_rejects_only_texts_without_letters(spark):
    empty_docs = documents(spark, [], LABELLED_DOCS_SCHEMA)
    model = fit_language_model(empty_docs)
    assert [model.predict(text)[:3] for text in ("kati", "1")] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert identify_languages(empty_docs, model).isEmpty()


def test_k_means_separates_clusters_and_drops_empty_ones():
    vectors = np.array([[1, 0, 0], [1, 0, 0], [0, 1, 0], [0, 0.8, 0.6]])
    assert np.allclose(
        spherical_k_means(vectors, 3), [[1, 0, 0], [0, 3 / 10**0.5, 1 / 10**0.5]]
    )
