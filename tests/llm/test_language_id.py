import math
import re
import zlib

import numpy as np
import pytest

from taktwerk.llm.language_id import KernelSettings, LanguageModel
from taktwerk.llm.queries import document_languages
from taktwerk.llm.string_kernel import GramMatrix, Landmarks, Spectra
from taktwerk.runtime.session import create_local_dataframe
from tests.compare import table_to_rows, run_sql
from tests.llm.corpora import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ta ri mo ne ku la",
    "bb": "ta sch ung ein ne ber",
    "cc": "ri ción la ez ño ue",
}


def create_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


def reference_kernel(left, right):
    def extract_ngrams(text):
        text = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        ngrams = {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }
        return {ngram for ngram in ngrams if ngram.strip()}

    left = extract_ngrams(left)
    right = extract_ngrams(right)
    return len(left & right) / math.sqrt(max(1, len(left) * len(right)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 5 + n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    rows += [rows[0]] * 200 + [(None, "aa"), ("123", "dd"), ("unlabelled", None)]
    settings = KernelSettings(max_examples=120, n_landmarks=45)
    return LanguageModel.fit(
        with_clashing_columns(create_labelled_df(spark, rows)), settings
    )


def test_kernel_and_precomputed_weights_match_reference():
    passages = ["Abc abd", "ÉTÉ, été!", "x", "abc abd"]
    texts = ["abc", " -- été 12 ab", "", "42", "xx x", "日本語"]
    landmarks = Landmarks(passages, 3)
    expected = np.array(
        [[reference_kernel(text, passage) for passage in passages] for text in texts]
    )
    assert landmarks.kernel(texts) == pytest.approx(expected)
    coefficients = np.random.default_rng(0).normal(size=(4, 2))
    ngram_weights = GramMatrix(*landmarks.folded_with(coefficients))
    assert ngram_weights.applied_to(Spectra.of(texts, 3)) == pytest.approx(
        expected @ coefficients, 1e-5
    )


def test_classifies_held_out_texts_of_any_length(spark, model):
    word_counts = [*range(8, 60), 50_000]
    rows = [
        (generate_text(-n, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in word_counts
    ]
    predictions = model.predict(create_labelled_df(spark, rows)).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(row.language.lang == row.lang for row in predictions)
    assert all(0.5 < row.language.score <= 1 for row in predictions)


def test_prediction_uses_end_of_long_text(spark, model):
    text = "ta " * 100_000 + generate_text(1, 200, SYLLABLES["cc"])
    assert (
        model.predict(create_documents_df(spark, [text])).first().language.lang == "cc"
    )


def test_long_text_prediction_is_robust_to_a_few_foreign_passages(spark, model):
    unknown_syllables = "а б в г д е ж з и к л м н о п р с т у ф"
    foreign_passages = [
        generate_text(2, 500, syllables)
        for syllables in (SYLLABLES["bb"], SYLLABLES["cc"], unknown_syllables)
    ]
    short_text, long_text = (
        generate_text(1, n_words, SYLLABLES["aa"]) for n_words in (150, 35_000)
    )
    docs_df = create_documents_df(
        spark,
        [
            short_text,
            " ".join([long_text, *foreign_passages]),
            f"{short_text} {list(range(9000))}",
        ],
    )
    baseline, *predictions = (row.language for row in model.predict(docs_df).collect())
    assert model.keep(docs_df, ["aa"]).count() == 3
    assert all(
        prediction.score == pytest.approx(baseline.score, abs=0.1)
        for prediction in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = model.predict(
        create_documents_df(spark, [None, "", "12 -- ½ 😀\x00"])
    ).collect()
    assert [tuple(row.language) for row in rows] == [("und", 0.0)] * 3


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    known_language_texts = [
        generate_text(1, 30, syllables) for syllables in SYLLABLES.values()
    ]
    texts = [
        *known_language_texts,
        known_language_texts[0],
        "これは日本語です",
        "Привет, мир",
        "404",
        None,
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts, [0, None, 2, 0, 4, 5, 6, 7])
    )
    rows = model.keep(docs_df).collect()
    assert [row.text for row in rows] == texts[:4] and all(
        map(keeps_clashing_columns, rows)
    )
    assert [row.text for row in model.keep(docs_df, ["bb"]).collect()] == [
        known_language_texts[1]
    ]


def test_handles_empty_inputs(spark, model):
    assert model.predict(create_documents_df(spark, [])).count() == 0
    untrained_model = LanguageModel.fit(create_labelled_df(spark, []))
    assert tuple(
        untrained_model.predict(create_documents_df(spark, ["words"])).first().language
    ) == ("und", 0.0)


def test_document_languages_query_is_accurate_on_held_out_split(spark, data_dir):
    true_labels = dict(
        table_to_rows(run_sql(data_dir, "SELECT doc_id, lang FROM documents"))
    )
    rows = document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
