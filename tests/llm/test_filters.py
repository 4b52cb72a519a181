"""Tests for the toxicity and quality filters, evaluated on held-out labels. Toxic and malformed texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludomart.llm import chains
from ludomart.llm.chains import Features, fit_chain
from ludomart.llm.quality import gumbel_noise, resample
from ludomart.llm.queries import read_table
from ludomart.llm.toxicity import fit_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import data_folder, get_executed_plan, to_records, to_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def sample(spark):
    """Return the labelled documents, the training labels and the held-out labels."""
    docs_df, labels_df = (
        read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    return (
        docs_df.join(labels_df, "doc_id", "left_semi"),
        labels_df.filter("doc_id % 4 > 0"),
        labels_df.filter("doc_id % 4 = 0"),
    )


def positive_rates_by_label(
    predictions_df, prediction_col: str, held_out_df, label_col: str
) -> dict[int, float]:
    """Return the fraction of documents predicted positive for each label value."""
    labelled_df = predictions_df.select(
        "doc_id", F.col(prediction_col).cast("int").alias("yes")
    ).join(held_out_df, "doc_id")
    return dict(to_sorted_tuples(labelled_df.groupBy(label_col).avg("yes")))


def test_flags_held_out_toxic_documents_in_all_languages(sample):
    docs_df, train_df, held_out_df = sample
    flag_rates = positive_rates_by_label(
        fit_toxicity(docs_df, train_df).score(docs_df), "toxic", held_out_df, "toxic"
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_resample_keeps_high_quality_and_drops_low_quality_held_out_documents(sample):
    docs_df, train_df, held_out_df = sample
    keep_rates = positive_rates_by_label(
        resample(docs_df, train_df).ranking, "kept", held_out_df, "quality"
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.2


def test_filters_match_scores_without_a_shuffle(spark):
    docs_df, labels_df = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, labels_df)
    resampled = resample(docs_df, labels_df)
    for filtered_df, passing_scores_df in (
        (model.without_toxic(docs_df), model.score(docs_df).filter("NOT toxic")),
        (resampled.rows(), resampled.ranking.filter("kept")),
    ):
        assert sorted(to_sorted_tuples(filtered_df)) == sorted(
            to_sorted_tuples(docs_df.join(passing_scores_df, "doc_id", "left_semi"))
        )
        assert (
            0 < filtered_df.count() < docs_df.count()
            and "Exchange" not in get_executed_plan(filtered_df)
        )


def test_classifier_chain_learns_categories_and_handles_edge_cases(spark):
    rng, texts, labels = random.Random(15), [], []
    for doc_id in range(300):
        is_rude = doc_id % 5 == 0
        is_menacing = doc_id % 7 == 0
        texts.append(
            generate_text(rng, 40)
            + " Blorg! “blorg”" * is_rude
            + " snarfle snarfling" * is_menacing
        )
        labels.append(
            (
                doc_id,
                is_rude,
                None if doc_id % 2 else is_menacing,
                is_rude or is_menacing,
            )
        )
    labels_df = spark.createDataFrame(
        labels * 2, "doc_id long, rude boolean, menacing boolean, toxic boolean"
    )
    model = fit_toxicity(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]),
        labels_df,
        ("rude", "menacing", "toxic"),
        lexicon={},
    )
    assert [len(link.weights) - len(model.cues) for link in model.links] == [0, 1, 2]
    assert model.links[-1].weights[-2:].min() > 1

    eval_texts = ["BLORG, blorg", "snarfles snarfled", *EDGE_CASE_TEXTS]
    rude, menacing, *edge_cases = to_records(
        model.score(make_documents_df(spark, eval_texts, [None] * len(eval_texts)))
    )
    assert rude["p_rude"] > 0.9 > 0.1 > rude["p_menacing"] and rude["toxic"]
    assert (
        menacing["p_rude"] < 0.1
        and len(edge_cases) == len(EDGE_CASE_TEXTS)
        and not any(row["toxic"] for row in edge_cases)
    )
    duplicate_id_df = make_documents_df(
        spark, [eval_texts[0], *EDGE_CASE_TEXTS], [7] * (1 + len(EDGE_CASE_TEXTS))
    )
    assert [
        row["text"] for row in to_records(model.without_toxic(duplicate_id_df))
    ] == EDGE_CASE_TEXTS


def test_chain_link_trains_on_out_of_fold_predictions(monkeypatch):
    # The only feature marks the positive rows of fold 0, so it only helps a model trained on that fold.
    target = np.arange(90) % 2
    folds = np.arange(90) // 30
    captured_features = []
    original_fit_link = chains.fit_link
    row_indices = np.flatnonzero(target * (folds == 0))
    features = Features(
        row_indices, np.zeros_like(row_indices), np.ones(len(row_indices)), (90, 1)
    )
    monkeypatch.setattr(
        chains,
        "fit_link",
        lambda *args: captured_features.append(args[0]) or original_fit_link(*args),
    )
    first_link, _ = fit_chain(
        features,
        np.column_stack((target, target)).astype(float),
        folds,
        np.array([True]),
    )
    assert first_link.probabilities(features)[row_indices].min() > 0.9
    assert captured_features[-1].times(np.array([0, 1]))[row_indices] == pytest.approx(
        0.5, abs=0.01
    )


def test_gumbel_noise_samples_in_proportion_to_weights(spark):
    weight = F.col("doc_id") % 4 + 1
    grouped = spark.range(40_000).toDF("doc_id").groupBy(F.expr("doc_id DIV 4"))
    sampled_df = grouped.agg(
        F.max_by(weight, F.log(weight) + gumbel_noise(0)).alias("weight")
    )
    counts_by_weight = dict(to_sorted_tuples(sampled_df.groupBy("weight").count()))
    assert counts_by_weight == pytest.approx(
        {n: 1000 * n for n in range(1, 5)}, rel=0.08
    )


def test_resample_keeps_exactly_top_k_rows_by_priority(spark):
    rng = random.Random(16)
    texts = [
        *(generate_text(rng, 200) for _ in range(60)),
        *["$$$ buy %%% now " * 50] * 10,
        *EDGE_CASE_TEXTS,
        "again",
        "no id",
    ]
    docs_df = make_documents_df(spark, texts, [*range(len(texts) - 2), 70, None])
    labels_df = spark.createDataFrame(
        [*((n, 1, None) for n in range(40)), (None, 1, 1), (61, None, 0)], LABELS_SCHEMA
    )
    rows = sorted(
        to_records(resample(docs_df, labels_df, k=50).ranking),
        key=lambda row: -row["priority"],
    )
    assert [row["kept"] for row in rows] == [True] * 50 + [False] * (len(texts) - 50)
    assert all(row["doc_id"] < 60 for row in rows[:50])
    assert [row["log_weight"] for row in rows if row["doc_id"] == 71] == [0]


@pytest.mark.parametrize("k", [0, 5, 100])
def test_resample_returns_up_to_k_edge_case_rows_with_all_columns(spark, k):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    sampled_df = resample(
        docs_df, spark.createDataFrame([(4, 1, 0)], LABELS_SCHEMA), k=k
    ).rows()
    assert sampled_df.columns == docs_df.columns and sampled_df.count() == min(
        k, len(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_filters_keep_all_rows_when_labels_are_empty(spark, texts):
    docs_df = make_documents_df(spark, texts)
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert to_sorted_tuples(
        fit_toxicity(docs_df, labels_df).score(docs_df).select("p_toxic", "toxic")
    ) == [(0, False)] * len(texts)
    assert to_sorted_tuples(resample(docs_df, labels_df).ranking.select("kept")) == [
        (True,)
    ] * len(texts)
