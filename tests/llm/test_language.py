import random
import zlib

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.language import fit_language_model, identify_language
from reelmart.llm.svm import fit_svm
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)

# Synthetic languages labelled with real codes. Languages in the same family share all but two syllables.
SYLLABLES = {
    "da": "sk en de ig or til øj æb",
    "sv": "sk en de ig or til öj äb",
    "es": "la mo ra te ci pa ón ñe",
    "pt": "la mo ra te ci pa ão nh",
    "isolate": "ქა რთ ულ ი",
}


def generate_language_text(lang: str, seed: object, word_count: int = 30) -> str:
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


TRAINING_ROWS = [
    (n, generate_language_text(lang, n), lang)
    for lang in SYLLABLES
    for n in range(400 if lang == "da" else 40)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "nl"), (2, "123", "nl"), (None, "no label", None)]
    return fit_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS + invalid_rows)),
        texts_per_language=30,
    )


def test_identifies_language_of_held_out_documents(spark, sample_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(sample_tables, "documents")
    }
    rows = queries.document_languages(spark, sample_tables).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_classifies_by_family_then_by_language(model):
    assert dict(
        zip(
            model.between.classes,
            (classifier.classes for classifier in model.within),
            strict=True,
        )
    ) == {
        "germanic": ["da", "sv"],
        "romance": ["es", "pt"],
        "isolate": ["isolate"],
    }
    for lang in SYLLABLES:
        assert {
            pred[0]
            for pred in model.predict(
                [generate_language_text(lang, -n) for n in range(1, 40)]
            )
        } == {lang}


def test_texts_ambiguous_within_family_score_lower(model):
    swedish = [generate_language_text("sv", -n) for n in range(1, 50)]
    ambiguous = [text.replace("öj", "").replace("äb", "") for text in swedish]
    assert {family for _, family, _ in model.predict(ambiguous)} == {"germanic"}
    assert (
        np.mean([score for *_, score in model.predict(ambiguous)])
        < 0.8
        < min(s for *_, s in model.predict(swedish))
    )


def test_batch_predictions_match_individual_predictions(model):
    texts = [
        "a",
        generate_language_text("es", "new"),
        "ø",
        "",
        generate_language_text("sv", "new", 3),
    ]
    assert model.predict(texts) == [model.predict([text])[0] for text in texts]


def test_fit_is_invariant_to_row_order_partitioning_and_duplicates(spark, model):
    refit_model = fit_language_model(
        documents(spark, TRAINING_ROWS[::-1] * 2).repartition(5), texts_per_language=30
    )
    assert np.array_equal(refit_model.between.weights, model.between.weights)


def test_handles_edge_case_rows(spark, model):
    mostly_portuguese = (
        generate_language_text("da", 0, 20_000)
        + " "
        + generate_language_text("pt", 0, 200_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... ́"),
        (4, mostly_portuguese, "da"),
        *[(None, generate_language_text("sv", 0))] * 2,
    ]
    result_df = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    )
    predictions = [row.language for row in result_df.collect()]
    assert predictions[:3] == [("und", None, 0.0)] * 3
    assert [pred.lang for pred in predictions[3:]] == ["pt", "sv", "sv"]
    assert_conflicting_columns_preserved(result_df)


def test_fits_model_with_zero_or_one_language(spark):
    empty_df = documents(spark, [])
    assert identify_language(empty_df, fit_language_model(empty_df)).isEmpty()
    assert fit_language_model(empty_df).predict(["words"]) == [("und", None, 0.0)]
    assert fit_language_model(documents(spark, [(1, "a", "en")])).predict(
        ["words"]
    ) == [("en", "germanic", 1.0)]


def test_svm_finds_maximum_margin_hyperplane():
    points = np.array([[1.0, 0], [3, 1], [-1, 0], [-4, 2]])
    weights = fit_svm(
        [(np.arange(2), point) for point in points],
        np.array([1, 1, -1, -1]),
        2,
        cost=1000,
    )
    assert weights == pytest.approx([1, 0], abs=0.06)
