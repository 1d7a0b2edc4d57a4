"""Tests for the ordinal toxicity model, including parameter recovery and held-out accuracy."""

from random import Random

import numpy as np
import pytest

from railhouse.llm import ordinal, plans, toxicity
from railhouse.llm.ordinal import SparseRows
from railhouse.operators.rows import report_frame
from railhouse.sources.tables import read_table
from tests.llm import support
from tests.support import get_data_dir

# "Grumph" is a made-up placeholder for an insult.
MODEL = toxicity.SeverityModel({"grumph": 6.0}, (3.0, 8.0))


def _make_labels(spark, rows):
    return report_frame(spark, rows, "doc_id long, toxic int")


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.6, (20_000, 4)).astype(float)
    weights = np.array([1.5, 0.0, 0.7, 2.0])
    thresholds = np.array([1.0, 2.5, 5.0])
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )

    features = SparseRows(*np.nonzero(dense), dense[dense > 0], dense.shape)
    fitted_weights, fitted_thresholds = ordinal.fit(features, grades, penalty=0.0)
    assert fitted_weights == pytest.approx(weights, abs=0.08)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.12)


def test_held_out_predictions_match_labels(spark):
    data_dir = get_data_dir("sf0.1")
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity_model(
        documents, labels.where("doc_id % 4 > 0"), escalate_at=plans.ESCALATION_WORDS
    )
    holdout_df = documents.join(labels.where("doc_id % 4 = 0"), "doc_id")
    scored_pdf = (
        toxicity.with_severity(holdout_df, model)
        .select("toxic", "severity", "grade")
        .toPandas()
    )
    is_rejected = scored_pdf.severity > toxicity.MAX_SEVERITY
    is_toxic = scored_pdf.toxic == 1

    assert is_rejected[is_toxic].mean() > 0.9 and is_rejected[~is_toxic].mean() < 0.005
    assert set(scored_pdf.grade) == {0, 1, 2, 3}


def test_learns_explicit_grades_and_generalizes_stems_to_unseen_words(spark):
    rng, texts = Random(1), []
    for doc_id in range(240):
        insults = [
            f"grumph{rng.choice('abcdef')}" for _ in range((0, 2, 9)[doc_id % 3])
        ]
        texts.append(" ".join([support.generate_text(doc_id, 50), *insults]))
    grades = [(doc_id, doc_id % 3) for doc_id in range(240)]
    edge_case_labels = [(None, 2), (0, None), (3, -1), (1, 0), (1, 1), (999, 2)]
    edge_case_rows = [(2, texts[2]), (None, "x"), (999, None)]
    documents = support.make_documents(spark, [*enumerate(texts), *edge_case_rows])
    model = toxicity.fit_severity_model(
        documents, _make_labels(spark, grades + edge_case_labels)
    )

    unseen_texts = [
        support.generate_text(500, 50) + " GRUMPHING!" * count for count in (0, 2, 9)
    ]
    scored_df = toxicity.with_severity(
        support.make_numbered_documents(spark, unseen_texts), model
    )
    assert support.collect_by_doc_id(scored_df, "grade") == [0, 1, 2]
    assert support.collect_by_doc_id(scored_df, "severity") == pytest.approx(
        [0, 1, 2], abs=0.15
    )


def test_edge_case_rows_are_scored_on_full_text(spark):
    texts = [
        None,
        "",
        "fine",
        "fine",
        support.generate_text(1, 200_000) + " x/Grumphs",
        "grumph " * 5,
    ]
    documents = support.with_clashing_columns(
        support.make_numbered_documents(spark, texts)
    )

    scores = 6 * np.log1p([0, 0, 0, 0, 1, 5])
    expected = sum(1 / (1 + np.exp(threshold - scores)) for threshold in (3, 8))
    scored_df = toxicity.with_severity(documents, MODEL)
    assert support.collect_by_doc_id(scored_df, "severity") == pytest.approx(expected)
    filtered_df = toxicity.drop_toxic(documents, MODEL)
    assert (
        filtered_df.columns == documents.columns
        and support.collect_by_doc_id(filtered_df, "text") == texts[:4]
    )
    support.assert_clashing_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "none toxic"]
)
def test_drops_no_rows_without_toxic_training_examples(spark, labels):
    documents = support.make_numbered_documents(spark, ["grumph", None])
    model = toxicity.fit_severity_model(
        documents, _make_labels(spark, labels), escalate_at=(4,)
    )
    assert toxicity.drop_toxic(documents, model).count() == 2


def test_empty_input_returns_no_rows(spark):
    empty_df = support.make_documents(spark, [])
    model = toxicity.fit_severity_model(empty_df, _make_labels(spark, [(1, 1)]))
    assert toxicity.with_severity(empty_df, model).collect() == []


def test_plan_scores_every_document(spark, sample_dir):
    scored_rows = plans.toxicity_grades(spark, sample_dir).collect()
    assert len(scored_rows) == read_table(spark, sample_dir, "documents").count()
    assert 0 < sum(row.toxic for row in scored_rows) < len(scored_rows) / 4
