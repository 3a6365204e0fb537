"""Tests for the quality and language classifiers, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventquay.llm import jobs
from eventquay.llm.jobs import DOCUMENTS, LABELS
from eventquay.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from eventquay.llm.quality import fit_grade_model, fit_sample, grade_documents
from eventquay.llm.support.fitting import LabelledSample
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support.builders import make_df
from tests.support.compare import collect_tuples

# Synthetic languages. Alphabets in the same family differ by only one letter.
ALPHABETS = {
    "da": "abcdefgæ",
    "es": "mnopqrsñ",
    "pt": "mnopqrsã",
    "sv": "abcdefgä",
    "xx": "uvwxyz",
}


@pytest.fixture(scope="module")
def toy_languages():
    texts = [
        random_text(seed, 40, letters)
        for letters in ALPHABETS.values()
        for seed in range(20)
    ]
    classes = np.repeat(np.arange(len(ALPHABETS)), 20)
    return LanguageModel.fit(
        LabelledSample(pa.array(texts), classes, list(ALPHABETS), np.full(5, 20))
    )


def test_grade_model_separates_quality_levels_on_held_out_ratings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = DOCUMENTS.read(spark, data_dir)
    ratings = LABELS.read(spark, data_dir).selectExpr(
        "doc_id", "if(toxic = 1, 0, 1 + quality) grade"
    )
    model = fit_grade_model(docs, ratings.filter("doc_id % 3 > 0"))
    held_out = docs.join(ratings.filter("doc_id % 3 = 0"), "doc_id")
    graded = grade_documents(held_out, model, at_least=2)
    by_grade = graded.groupBy("grade").agg(
        F.expr("avg(int(tail_probability >= 0.5))"), F.avg("expected_grade")
    )
    _, keep_rates, mean_grades = zip(*collect_tuples(by_grade))
    assert keep_rates[0] < 0.05 and keep_rates[1] < 0.08 and keep_rates[2] > 0.97
    assert np.rint(mean_grades).tolist() == [0, 1, 2]
    assert graded.selectExpr("avg(abs(expected_grade - grade))").first()[0] < 0.1


def test_grade_model_fits_five_ordinal_grades():
    def make_reviews(seeds):
        texts = [
            f"{random_text(n, 20)} {'fine ' * (n % 5)}{'poor ' * (4 - n % 5)}"
            for n in seeds
        ]
        return pa.array(texts), np.array(seeds) % 5

    model = fit_sample(
        LabelledSample(*make_reviews(range(500)), [1, 2, 3, 4, 5], np.full(5, 100))
    )
    texts, classes = make_reviews(range(500, 600))
    probabilities = model.chances(texts)
    assert (np.diff(model.thresholds) > 0).all()
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == classes).mean() > 0.9


def test_middle_grade_is_learned_from_class_specific_words():
    def make_reviews(seeds):
        texts = [
            f"{random_text(n, 60)} {['awful', 'middling', ''][n % 3]}" for n in seeds
        ]
        return pa.array(texts), np.array(seeds) % 3

    model = fit_sample(
        LabelledSample(*make_reviews(range(600)), [0, 1, 2], np.array([1, 1, 8]))
    )
    texts, classes = make_reviews(range(600, 900))
    assert (model.chances(texts).argmax(axis=1) == classes).mean() > 0.98


def test_every_sample_document_is_graded(spark, sample_dir):
    graded = collect_tuples(jobs.quality_grades(spark, sample_dir))
    assert len(graded) == DOCUMENTS.read(spark, sample_dir).count()
    assert all(
        0 <= 2 * tail_prob <= grade + 1e-9 <= 2.001 for _, grade, tail_prob, _ in graded
    )
    assert 0.6 < np.mean([keep for *_, keep in graded]) < 0.9


@pytest.mark.parametrize(
    ("rated", "ungraded"),
    [
        ([(2, 0), (4, 1), (6, 0), (8, 2), (8, 1), (7, None), (None, 2), (99, 1)], 3),
        ([(6, 1)], 3),
        ([(1, 0), (2, 1)], 3),
        ([], len(EDGE_CASE_ROWS)),
    ],
)
def test_grading_handles_edge_case_rows_and_ratings(spark, rated, ungraded):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = fit_grade_model(docs, make_df(spark, rated, "doc_id long, grade int"))
    graded = collect_tuples(
        grade_documents(docs, model, at_least=1), "tail_probability", "label"
    )
    assert len(graded) == len(EDGE_CASE_ROWS)
    assert graded[:ungraded] == [(None, "mine")] * ungraded
    assert all(0 <= tail_prob <= 1 for tail_prob, _ in graded[ungraded:])
    assert grade_documents(documents(spark, []), model, at_least=1).isEmpty()


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    predictions = jobs.languages(spark, sample_dir).join(
        DOCUMENTS.read(spark, sample_dir), "doc_id"
    )
    rows = collect_tuples(predictions.filter("held_out"), "lang", "lang_pred", "score")
    assert 280 < len(rows) < 390
    assert np.mean([lang == predicted for lang, predicted, _ in rows]) > 0.98
    assert all(0 <= score <= 1 for *_, score in rows)


def test_distinguishes_languages_within_a_family(toy_languages):
    members = {
        family: model.names.tolist() for family, model in toy_languages.within.items()
    }
    assert members == {
        "germanic": ["da", "sv"],
        "other": ["xx"],
        "romance": ["es", "pt"],
    }
    held_out = pa.array(
        [random_text(99, 15, letters).upper() for letters in ALPHABETS.values()]
    )
    assert toy_languages.predict(held_out)[0].tolist() == list(ALPHABETS)


def test_language_is_undetermined_only_for_texts_without_letters(spark, toy_languages):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, "12 + ½ 😀"), (10, "中")])
    rows = collect_tuples(
        identify_languages(docs, toy_languages), "doc_id", "lang_pred", "score"
    )
    assert [row for row in rows if row[1] == "und"] == [
        (x, "und", 0) for x in (1, 2, 3, 9)
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    assert len({row[1:] for row in rows if row[0] in (None, 6, 7)}) == 1


def test_filter_rejects_unknown_scripts_and_excluded_languages(spark, toy_languages):
    texts = [
        random_text(1, 30, letters)
        for letters in (ALPHABETS["da"], ALPHABETS["es"], "жзиклм")
    ]
    docs = documents(spark, enumerate([*texts, ""]))
    filtered = filter_by_language(docs, toy_languages)
    assert collect_tuples(filtered, "doc_id", "score") == [(0, "mine"), (1, "mine")]
    assert collect_tuples(
        filter_by_language(docs, toy_languages, ["es"]), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, {"und": 10}), ("en", {"und": 3, "en": 7})]
)
def test_language_model_fits_with_zero_or_one_language(spark, lang, expected):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    model = fit_language_model(docs)
    assert (
        dict(
            collect_tuples(identify_languages(docs, model).groupBy("lang_pred").count())
        )
        == expected
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
