from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, sample_dir, collect_tuples
from tillhouse.llm.corpus import read_table, workspace
from tillhouse.llm.quality import (
    QualityModel,
    fit_quality,
    filter_by_quality_score,
    quality_scores,
    score_quality,
)
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores
from tillhouse.llm.training import sample_labelled_documents

# Insults made up for the tests.
INSULTS = ["blorfhead", "snarg", "quibbit"]


def labels(spark, rows, label_col: str):
    return create_df(spark, rows, f"doc_id long, {label_col} int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {INSULTS[n % 3] * (n % 5 == 0)} {generate_text(-n, 60)}",
        )
        for n in range(1, 301)
    ]
    return fit_toxicity(
        create_documents_df(spark, rows),
        labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows], "toxic"),
    )


def test_identifies_toxic_sentences_from_document_level_labels(spark, toxicity_model):
    text = (
        "Ça va très bien. You utter SNARG, you! All is well\nWhat blorfhead? The end."
    )
    scored = (
        score_toxicity(
            create_documents_df(spark, [(0, "é. é"), (1, text)], 1), toxicity_model
        )
        .filter("doc_id = 1")
        .first()
    )
    assert [sentence.text for sentence in scored.sentences] == [
        "You utter SNARG, you",
        "What blorfhead",
    ]
    assert all(
        text[sentence.start : sentence.end] == sentence.text
        for sentence in scored.sentences
    )
    p_nontoxic = np.prod([1 - sentence.score for sentence in scored.sentences]) / (
        1 + np.exp(toxicity_model.leak)
    )
    assert 1 - scored.score == pytest.approx(p_nontoxic)


def test_toxicity_prediction_is_robust_to_text_length(spark, toxicity_model):
    rows = [
        *edge_case_rows(),
        (1, generate_text(1, 200_000)),
        (2, generate_text(1, 200_000) + " quibbit"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)), toxicity_model
    ).collect()
    assert Counter((row.doc_id, row.score >= 0.3) for row in scored) == Counter(
        (n, n == 2) for n, _ in rows
    )


def test_duplicated_toxic_text_does_not_make_benign_words_toxic(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {'snarg' * (n % 10 == 0)}") for n in range(200)
    ]
    rows += [(10 * n, f"{generate_text(999, 60)}. snarg") for n in range(20, 120)]
    model = fit_toxicity(
        create_documents_df(spark, rows),
        labels(spark, [(n, int(n % 10 == 0)) for n, _ in rows], "toxic"),
    )
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, generate_text(999, 60)), (2, "snarg")]), model
    )
    assert {row.doc_id: row.score >= 0.3 for row in scored_df.collect()} == {
        1: False,
        2: True,
    }


def test_forward_pass_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(3, 9))
    values = rng.normal(size=9)
    logits, _ = QualityModel((), 0, 1, np.ones(1), weights, factors).forward(
        np.zeros(9, int), np.arange(9), values
    )
    interactions = sum(
        factors[:, i] @ factors[:, j] * values[i] * values[j]
        for i, j in combinations(range(9), 2)
    )
    assert logits[0] == pytest.approx(1 + weights @ values + interactions)


def test_factorization_machine_learns_nonlinear_feature_interaction(spark):
    rng = random.Random(4)
    features = {
        n: (rng.random() < 0.5, rng.choice(["tables", "essays"])) for n in range(600)
    }
    rows = [
        (n, generate_text(n, 40) + "12 34 " * 30 * has_digits, source)
        for n, (has_digits, source) in features.items()
    ]
    high_quality_ids = {
        n
        for n, (has_digits, source) in features.items()
        if has_digits == (source == "tables")
    }
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    labels_df = labels(
        spark, [(n, int(n in high_quality_ids)) for n in range(400)], "quality"
    )
    model = fit_quality(docs_df, labels_df, metadata=["source"])
    filtered_df = filter_by_quality_score(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and {row.doc_id for row in filtered_df.collect()} == high_quality_ids
    )

    edge_cases = [*edge_case_rows(), (1, generate_text(1, 200_000), None)]
    scored = score_quality(create_documents_df(spark, edge_cases), model).collect()
    assert Counter(row.doc_id for row in scored if 0 <= row.score <= 1) == Counter(
        row[0] for row in edge_cases
    )


def test_training_sample_is_bounded_and_excludes_ambiguous_ids(spark):
    label_rows = [
        (9001, 1),
        (9001, 1),
        (9002, 0),
        (9002, 1),
        (9003, None),
        (None, 1),
        (9005, 0),
        (9006, 1),
        (77, 1),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    label_rows = labels(spark, label_rows, "toxic")
    with workspace(spark) as scratch:
        sample_df = sample_labelled_documents(docs_df, label_rows, "toxic", 10, scratch)
        assert sorted(collect_tuples(sample_df.select("doc_id", "label"))) == [
            (9001, 1),
            (9005, 0),
        ]
        assert (
            sample_labelled_documents(docs_df, label_rows, "toxic", 1, scratch).count()
            <= 1
        )


@pytest.mark.parametrize(
    ("label", "fit", "score", "prior"),
    [
        ("toxic", fit_toxicity, score_toxicity, 0.05),
        ("quality", fit_quality, score_quality, 0.5),
    ],
)
def test_fit_handles_empty_and_single_class_training_data(
    spark, label, fit, score, prior
):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, edge_case_rows())
    prior_model = fit(empty_df, labels(spark, [], label))
    assert score(empty_df, prior_model).isEmpty()
    assert [
        row.score for row in score(docs_df, prior_model).collect()
    ] == pytest.approx([prior] * len(edge_case_rows()))
    single_class_model = fit(docs_df, labels(spark, [(9001, 1), (9002, 1)], label))
    assert (
        score(docs_df, single_class_model).filter("doc_id = 9001").first().score > 0.5
    )


@pytest.mark.parametrize(
    ("label", "query", "folds", "fold"),
    [("toxic", toxicity_scores, 4, 2), ("quality", quality_scores, 3, 1)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, label, query, folds, fold
):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    scored = {row.doc_id: row for row in query(spark, sample_dir("sf0.1")).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % folds == fold)
        for n, row in scored.items()
    )
    true_labels = dict(labels_df.select("doc_id", label).collect())
    confusion = Counter(
        (y_true, scored[n].predicted)
        for n, y_true in true_labels.items()
        if scored[n].held_out
    )
    assert all(
        confusion[y_true, y_true] > 0.9 * (confusion[y_true, 0] + confusion[y_true, 1])
        for y_true in (0, 1)
    )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    labels_df.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    ).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df.withColumns({"lang": F.lit("x"), "source": F.lit("y")}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {row.doc_id: row for row in query(spark, str(tmp_path)).collect()} == scored
