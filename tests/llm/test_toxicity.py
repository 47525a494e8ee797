"""Tests for boosted trees, calibration and toxicity scoring. Abusive texts are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelcast.llm import queries
from fuelcast.llm.boosting import fit_isotonic, fit_trees
from fuelcast.llm.dataset import DOCUMENTS, LABELS, is_held_out
from fuelcast.llm.toxicity import drop_toxic, train_toxicity_model
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    make_df_with_conflicting_columns,
)

VOTES_SCHEMA = "doc_id bigint, toxic int"


def train_model(spark, non_toxic_template: str, toxic_template: str, **options):
    docs = [
        (
            n,
            f"{generate_text(n, 30)} {(non_toxic_template, toxic_template)[n % 2].format(n)}",
        )
        for n in range(200)
    ]
    labels = [*((n, n % 2) for n in range(200)), (0, 0), (None, 1), (2, None), (999, 1)]
    edge_case_docs = [(None, "no id"), (1, None), docs[0]]
    training_dfs = make_df_with_conflicting_columns(
        spark, docs + edge_case_docs
    ), make_df(spark, VOTES_SCHEMA, labels)
    return train_toxicity_model(*training_dfs, **options)


def predict_toxic_labels(spark, model, *suffixes: str) -> list[bool]:
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (n, f"{generate_text(500, 30)} {suffix}")
            for n, suffix in enumerate(suffixes)
        ],
    )
    return [
        score >= 0.5 for _, score in rows_of(docs.select("doc_id", model.score("text")))
    ]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = ((features[:, 0] > 0.5) != (features[:, 1] > -0.5)).astype(float)
    trees = fit_trees(features[:2000], labels[:2000])
    assert ((trees.margin(features[2000:]) > 0) == labels[2000:]).mean() > 0.95


def test_calibration_pools_violators_and_ties():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0.0, 1, 0, 1, 0, 1])
    )
    assert calibration(np.array([0, 1.5, 2, 4, 9])).tolist() == [0, 0.25, 0.5, 0.5, 1]


def test_classifies_held_out_documents(spark, medium_dataset):
    scores = queries.toxicity_scores(spark, medium_dataset).where("held_out")
    labelled_df = scores.join(LABELS.read(spark, medium_dataset), "doc_id")
    [(_, false_positive_rate), (_, recall)] = rows_of(
        labelled_df.groupBy("toxic").agg(F.avg("predicted"))
    )
    assert false_positive_rate < 0.03 and recall > 0.7


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, small_dataset, tmp_path, query):
    flipped_labels = {
        name: F.when(is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    LABELS.read(spark, small_dataset).withColumns(flipped_labels).write.parquet(
        LABELS.path(str(tmp_path))
    )
    masked_columns = dict.fromkeys(["lang", "source"], F.lit("x"))
    docs = DOCUMENTS.read(spark, small_dataset).withColumns(masked_columns)
    docs.repartition(3).write.parquet(DOCUMENTS.path(str(tmp_path)))
    assert_same_rows(
        rows_of(query(spark, str(tmp_path))), rows_of(query(spark, small_dataset))
    )


def test_detects_unseen_and_obfuscated_word_variants(spark):
    model = train_model(spark, "plumb{}x", "grosk{}x", max_examples=150)
    assert predict_toxic_labels(spark, model, "groskenly", "GR0$KENLY", "plumbing") == [
        True,
        True,
        False,
    ]


def test_flags_insult_only_near_second_person_pronoun(spark):
    model = train_model(spark, "you a b c d e f g stupid", "a b c d e f you g stupid")
    suffixes = "you e d c b a g f stupid", "e d c b a g f stupid you"
    assert predict_toxic_labels(spark, model, *suffixes) == [False, True]


def test_drop_toxic_preserves_non_toxic_edge_case_rows(spark):
    model = train_model(spark, "fine day", "idiot moron")
    toxic_rows = [
        (100, "idiot moron"),
        (None, f"{generate_text(9, 30_000)} {'idiot moron ' * 9000}"),
    ] * 2
    filtered_df = drop_toxic(
        make_df_with_conflicting_columns(spark, [*make_edge_case_rows(), *toxic_rows]),
        model,
    )
    assert rows_of(filtered_df) == rows_of(
        make_df_with_conflicting_columns(spark, make_edge_case_rows())
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity_model(
        make_df(spark, DOCS_SCHEMA, []), make_df(spark, VOTES_SCHEMA, [])
    )
    assert predict_toxic_labels(spark, model, "idiot") == [False]
    assert not predict_toxic_labels(spark, model)
