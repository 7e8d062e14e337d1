"""Shared training utilities for the document classifiers: fold assignment, bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty
from tillhouse.sources.scratch import ScratchDir


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    scratch: ScratchDir,
    *extra_cols: Column,
) -> DataFrame:
    """Materialize at most `max_examples` labelled documents with doc_id, text, `extra_cols` and a 0/1 `label`.

    Sampling is deterministic because it takes the ids with the smallest hashes. An id is excluded if it is null,
    has no label or conflicting labels, or maps to more than one distinct text. Duplicate rows count once.
    """
    binary_label = (F.col(label_col).cast("int") > 0).cast("int")
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(binary_label).alias("label"), F.max(binary_label).alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = scratch.save(
        valid_labels.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = documents.select(
        "doc_id", F.struct(text_or_empty().alias("text"), *extra_cols).alias("example")
    )
    text_hash = F.xxhash64("example.text")
    return scratch.save(
        examples.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(
            F.min("example").alias("example"),
            (F.min(text_hash) == F.max(text_hash)).alias("one_text"),
        )
        .filter("one_text")
        .select("doc_id", "example.*", "label")
    )


def build_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    """Select doc_id, held_out, score, `predicted` (1 if score >= `threshold`, else 0) and `extra_cols`."""
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Gradient descent with per-parameter learning rates (Kingma and Ba, 2015). Updates the arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Apply one update, given a gradient for each parameter array."""
        self._steps += 1
        rate = self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
