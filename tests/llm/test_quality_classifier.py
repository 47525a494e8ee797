"""Tests for positive-unlabelled learning: class prior, PU risk, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelcast.llm import queries
from fuelcast.llm.dataset import LABELS
from fuelcast.llm.quality_classifier import (
    FEATURES,
    estimate_prior,
    minimise_pu_risk,
    extract_quality_features,
    train_quality_model,
)
from tests.builders import make_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    make_df_with_conflicting_columns,
)


def with_features(docs):
    return docs.withColumn("features", extract_quality_features("text"))


def test_classifies_held_out_documents(spark, medium_dataset):
    scores = queries.quality_scores(spark, medium_dataset).where("held_out")
    labelled = scores.join(LABELS.read(spark, medium_dataset), "doc_id")
    [(_, false_positive_rate), (_, true_positive_rate)] = rows_of(
        labelled.groupBy("quality").agg(F.avg("predicted"))
    )
    assert false_positive_rate < 0.2 and true_positive_rate > 0.95


def test_extracts_features_for_known_example(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "go go go\nGo 42!\ngo go go")])
    [(values,)] = rows_of(with_features(docs), "features")
    expected = {
        "word_length": 17 / 8,
        "capital_share": 1 / 17,
        "digit_share": 2 / 17,
        "top_word_share": 5 / 8,
        "stutter_share": 4 / 8,
        "repeated_pair_share": 3 / 8,
        "repeated_line_share": 1 / 3,
        "unfinished_line_share": 2 / 3,
    }
    assert {name: values[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_decision_boundary_of_gaussian_mixture(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(20_000) < prior
    positives, unlabelled = rng.normal(2, 1, 10_000), rng.normal(
        np.where(is_positive, 2, -2), 1
    )
    histograms = [
        np.histogram(values, 200, (-8, 8))[0] for values in (positives, unlabelled)
    ]
    assert estimate_prior(*histograms) == pytest.approx(prior, abs=0.03)

    positives, unlabelled = (
        np.column_stack([np.ones(len(values)), values])
        for values in (positives, unlabelled)
    )
    assert (
        (unlabelled @ minimise_pu_risk(positives, unlabelled, prior) > 0) == is_positive
    ).mean() > 0.96


def test_detects_low_quality_without_negative_labels_despite_duplicates(spark):
    positives = [(1, generate_text(seed, 40 + seed * 37 % 101)) for seed in range(400)]
    negatives = [(0, text.upper().replace(" ", "!! ")) for _, text in positives[:100]]
    unlabelled = with_features(
        make_df(
            spark, DOCS_SCHEMA, [*positives[100:], *negatives, *[negatives[0]] * 500]
        )
    )
    model = train_quality_model(
        with_features(make_df(spark, DOCS_SCHEMA, positives[::2])),
        unlabelled,
        max_examples=300,
    )
    assert model.prior == pytest.approx(0.75, abs=0.08)
    predictions = rows_of(unlabelled.select("doc_id", model.score("features") >= 0.3))
    assert np.mean([label == predicted for label, predicted in predictions]) > 0.98


def test_handles_edge_case_rows(spark):
    unlabelled = with_features(
        make_df_with_conflicting_columns(spark, make_edge_case_rows())
    )
    model = train_quality_model(unlabelled.where("doc_id = 100"), unlabelled)
    scores = rows_of(unlabelled.select("text", model.score("features")))
    assert [0 <= score <= 1 for _, score in scores] == [True] * len(
        make_edge_case_rows()
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


def test_handles_empty_inputs(spark):
    empty_df, single_row_df = (
        with_features(make_df(spark, DOCS_SCHEMA, rows)) for rows in ([], [(1, "text")])
    )
    model = train_quality_model(empty_df, single_row_df)
    assert rows_of(single_row_df.select(model.score("features"))) == [(0.5,)]
    assert not rows_of(empty_df.select(model.score("features")))
