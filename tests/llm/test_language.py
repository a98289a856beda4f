"""Tests for error-correcting codewords, decoding and held-out accuracy on synthetic languages."""

import random
from itertools import combinations

import numpy as np
import pytest

from daybook.llm import language
from tests.build import make_df
from tests.llm.corpus import TextGenerator, collect_by_id, make_docs_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def writers():
    rng = random.Random(12)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouäé"
    ]
    return {
        f"l{index}": TextGenerator(index, rng.sample(syllables, 20))
        for index in range(8)
    }


@pytest.fixture(scope="module")
def model(spark, writers):
    rows = [
        (generator.text(100), lang)
        for lang, generator in writers.items()
        for _ in range(300 if lang == "l0" else 30)
    ]
    rows += [(None, "none"), ("123", "digits"), ("unlabelled", None)]
    return language.fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), max_passages=1600
    )


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_corrects_any_single_classifier_error(n_languages):
    code_matrix = language.codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(code_matrix, 2)) >= 3
    weights = np.full(code_matrix.shape, 1 / code_matrix.shape[1])
    for index, codeword in enumerate(code_matrix):
        for sign_flips in 1 - 2 * np.eye(code_matrix.shape[1]):
            assert (
                language.decode(
                    3 * codeword * sign_flips, code_matrix, weights
                ).argmax()
                == index
            )


def test_decoding_downweights_weak_classifiers_per_language():
    code_matrix = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -3.0])
    assert language.decode(margins, code_matrix, np.full((2, 2), 0.5)).argmax() == 1
    assert (
        language.decode(
            margins, code_matrix, np.array([[0.9, 0.1], [0.5, 0.5]])
        ).argmax()
        == 0
    )


def test_classifies_held_out_texts(spark, writers, model):
    labels = [lang for lang in writers for _ in range(20)]
    rows = collect_by_id(
        language.identify_language(
            make_docs_df(spark, [writers[lang].text(30) for lang in labels]), model
        )
    )
    assert model.languages == list(writers)
    assert [row.lang_pred for row in rows] == labels
    assert not any(row.ambiguous for row in rows)


def test_handles_mixed_long_and_non_alphabetic_texts(spark, writers, model):
    mixed_text = writers["l1"].text(300) + writers["l2"].text(300)
    dominant_suffix_text = writers["l3"].text(50_000) + writers["l4"].text(200_000)
    texts = [mixed_text, dominant_suffix_text, None, "", "12 + 3 😀", "x"]
    mixed_row, long_row, *non_alpha_rows, single_letter_row = collect_by_id(
        language.identify_language(make_docs_df(spark, texts), model)
    )
    assert mixed_row.ambiguous and mixed_row.lang_pred in ("l1", "l2")
    assert long_row.lang_pred == "l4"
    assert {(row.lang_pred, row.score) for row in non_alpha_rows} == {("und", 0)}
    assert single_letter_row.ambiguous and single_letter_row.lang_pred in writers


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("only one", "xx")], ("xx", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = language.fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    (row,) = collect_by_id(
        language.identify_language(make_docs_df(spark, ["word"]), model)
    )
    assert (row.lang_pred, row.score) == expected
