"""Toxicity detection with multiple-instance learning: document labels train sentence scores that locate toxic spans.

Each document is a bag of sentences and is toxic if any sentence is (noisy-OR). A sentence's logit sums the weights
of its cues, the word and stem features selected as toxicity indicators. A sentence without cues scores 0, so length
alone cannot make a document toxic. One `leak` term per document accounts for labels that no sentence explains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    WORD_CLASSES,
    TextBatch,
    Tokens,
    byte_classes,
    build_list_array,
    split_batches,
)
from tillhouse.llm.corpus import read_table, text_or_empty, workspace
from tillhouse.llm.training import (
    Adam,
    in_fold,
    sample_labelled_documents,
    sigmoid,
    build_predictions,
)

THRESHOLD = 0.3
STEM_BYTES = (4, 6)
# Evidence is a likelihood-ratio statistic, so its square root is a z-score. A feature reaching CLEAR_EVIDENCE is a cue.
# A feature reaching only SOME_EVIDENCE must also reach it among the documents that contain no clear cue.
CLEAR_EVIDENCE, SOME_EVIDENCE = 17.0, 5.0

_BASE_LOGIT = -4.0
# Evidence also caps each weight, so a weak cue flags a document only if it occurs in several sentences.
_WEIGHT_PER_DEVIATION = 0.5
_SPARSITY, _DROPOUT = 0.15, 0.5
_MIN_WEIGHT = 0.5
_TRAINING_STEPS = 400
_STOP, _LINE_END, _BLANK = 1, 2, 3
_DELIMITER_CLASSES = byte_classes(b".!?", b"\n\r", b" \t")
_SCORE_SCHEMA = "doc_id long, score double, sentences array<struct<start: long, end: long, score: double, text: string>>"

Counts = TypeVar("Counts", Column, np.ndarray)


class ToxicityModel(NamedTuple):
    """Model parameters: cue hashes, cue weights and the leak (the toxicity logit of a document with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Train a model on at most `max_examples` labelled documents, selected by `sample_labelled_documents`.

    The sample is deduplicated, otherwise every word of a heavily duplicated text would look predictive. Spark counts
    all words and stems and selects the top `max_cues` by evidence; only their occurrences reach the optimiser.
    Unless both classes are present the model has no cues, and every text scores the smoothed rate of toxic examples
    (0.05 for an empty sample).
    """
    with workspace(documents.sparkSession) as scratch:
        sample = sample_labelled_documents(
            documents, labels, label, max_examples, scratch
        )
        sample = scratch.save(
            sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
        )
        cues, evidence = _select_toxic_features(sample, max_cues)
        bag_schema = "doc_id long, label int, sentence array<int>, cue array<int>"
        bags = (
            sample.mapInArrow(partial(_build_bags, cues), bag_schema)
            .toArrow()
            .sort_by("doc_id")
        )
    weights, leak = _fit_noisy_or(bags, evidence)
    return ToxicityModel(
        cues[weights >= _MIN_WEIGHT], weights[weights >= _MIN_WEIGHT], leak
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score documents without a shuffle, returning doc_id, a `score` from 0 to 1 and the flagged `sentences`.

    A sentence is flagged if it reaches `threshold`, or has the highest score in a document that does. Each carries
    its character range (zero-based, end exclusive), score and text. A null or empty text gets the leak probability
    and no sentences. Each row is scored independently and in full, so null ids and duplicate rows are preserved.
    Other columns are ignored.
    """
    input_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return input_df.mapInArrow(partial(_score_batches, model, threshold), _SCORE_SCHEMA)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the labels, then score every document and extract its flagged sentences."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return build_predictions(
        score_toxicity(documents, model), held_out, THRESHOLD, "sentences"
    )


def _sentence_features(texts: TextBatch) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the sentence spans (first word to last), and the sentence index and hash of every word and stem."""
    delimiters = texts.classify(_DELIMITER_CLASSES)
    boundaries = np.flatnonzero(
        (delimiters[:-1] == _LINE_END)
        | ((delimiters[:-1] == _STOP) & (delimiters[1:] == _BLANK))
    )
    starts, ends, doc_idx = texts.tokens(WORD_CLASSES)
    is_sentence_start = np.zeros(len(starts) + 1, bool)
    is_sentence_start[
        np.searchsorted(starts, np.concatenate([boundaries, texts.offsets]))
    ] = True
    sentences = Tokens(
        starts[is_sentence_start[:-1]],
        ends[is_sentence_start[1:]],
        doc_idx[is_sentence_start[:-1]],
    )

    lowercased = texts.lower()
    word_sentence_idx = np.cumsum(is_sentence_start[:-1]) - 1
    sentence_idx = [word_sentence_idx]
    features = [lowercased.hashes(starts, ends)]
    for size in STEM_BYTES:
        has_stem = np.flatnonzero(ends - starts >= size)
        sentence_idx.append(word_sentence_idx[has_stem])
        features.append(~lowercased.hashes(starts[has_stem], starts[has_stem] + size))
    return sentences, np.concatenate(sentence_idx), np.concatenate(features)


def _find_cues(
    texts: TextBatch, cues: pd.Index
) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the sentences that contain a cue, and their sorted, distinct (sentence index, cue index) pairs."""
    sentences, sentence_idx, features = _sentence_features(texts)
    cue_idx = cues.get_indexer(features)
    sentence_idx, cue_idx = np.divmod(
        np.unique((sentence_idx * len(cues) + cue_idx)[cue_idx >= 0]), len(cues)
    )
    matched_idx, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    return Tokens(*(column[matched_idx] for column in sentences)), sentence_idx, cue_idx


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in split_batches(batches):
        sentences, sentence_idx, features = _sentence_features(texts)
        feature_idx, unique_features = pd.factorize(features)
        feature_idx, doc_idx = np.divmod(
            pd.unique(feature_idx * len(texts) + sentences.owners[sentence_idx]),
            len(texts),
        )
        toxic_counts = np.bincount(
            feature_idx[batch["label"].to_numpy()[doc_idx] == 1],
            minlength=len(unique_features),
        )
        yield pa.record_batch(
            {
                "feature": unique_features,
                "toxic": toxic_counts,
                "seen": np.bincount(feature_idx),
            }
        )


def _evidence_score(
    toxic_count: Counts,
    doc_count: Counts,
    base_rate: float,
    log: Callable[[Counts], Counts],
) -> Counts:
    """Return the likelihood-ratio statistic for `toxic_count` of `doc_count` documents being toxic at `base_rate`."""
    outcomes = (toxic_count, base_rate), (doc_count - toxic_count, 1 - base_rate)
    return sum(
        2 * count * log((count + 1e-9) / (doc_count * rate + 1e-9))
        for count, rate in outcomes
    )


def _select_toxic_features(
    sample: DataFrame, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features that at least double the baseline odds of toxicity, and their evidence scores."""
    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64), np.empty(0)
    toxic_count = F.sum("toxic")
    doc_count = F.sum("seen")
    raises_odds = (toxic_count > 1) & (
        toxic_count * (1 - base_rate) >= 2 * base_rate * (doc_count - toxic_count)
    )
    top_features = (
        sample.mapInArrow(_count_features, "feature long, toxic long, seen long")
        .groupBy("feature")
        .agg(
            F.when(
                raises_odds, _evidence_score(toxic_count, doc_count, base_rate, F.log)
            ).alias("evidence")
        )
        .where(F.col("evidence") >= SOME_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _build_bags(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cue_lookup = pd.Index(cues)
    for batch, texts in split_batches(batches):
        sentences, sentence_idx, cue_idx = _find_cues(texts, cue_lookup)
        doc_idx = sentences.owners[sentence_idx]
        position_in_bag = sentence_idx - np.searchsorted(sentences.owners, doc_idx)
        indices = {"sentence": position_in_bag, "cue": cue_idx}
        columns = {
            name: build_list_array(doc_idx, values.astype(np.int32), len(texts))
            for name, values in indices.items()
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                **columns,
            }
        )


def _noisy_or_hazards(
    logits: np.ndarray, bag_idx: np.ndarray, n_bags: int, leak: float
) -> np.ndarray:
    """Compute the noisy-OR in log space: -log P(neither the leak nor any sentence is active) for each bag."""
    return np.logaddexp(0, leak) + np.bincount(bag_idx, np.logaddexp(0, logits), n_bags)


def _weight_upper_bounds(
    evidence: np.ndarray, is_toxic: np.ndarray, bag_idx: np.ndarray, cue_idx: np.ndarray
) -> np.ndarray:
    """Return the upper bound on each cue's weight, given the bag index and cue index of every occurrence."""
    is_clear = evidence >= CLEAR_EVIDENCE
    unexplained = np.bincount(bag_idx, is_clear[cue_idx], len(is_toxic)) == 0
    bag_idx, cue_idx = np.divmod(
        np.unique((bag_idx * len(evidence) + cue_idx)[unexplained[bag_idx]]),
        len(evidence),
    )
    toxic_counts = np.bincount(cue_idx, is_toxic[bag_idx], len(evidence))
    doc_counts = np.bincount(cue_idx, minlength=len(evidence))
    base_rate = is_toxic[unexplained].sum() / max(unexplained.sum(), 1)
    residual_evidence = _evidence_score(toxic_counts, doc_counts, base_rate, np.log)
    is_significant = (residual_evidence >= SOME_EVIDENCE) & (
        toxic_counts > np.maximum(1, base_rate * doc_counts)
    )
    return _WEIGHT_PER_DEVIATION * np.sqrt(
        np.select([is_clear, is_significant], [evidence, residual_evidence])
    )


def _fit_noisy_or(bags: pa.Table, evidence: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the leak and sparse cue weights by maximum likelihood, clipping each weight between 0 and its upper bound.

    Each step applies sentence dropout, otherwise a cue that always co-occurs with another would never be learnt.
    """
    is_toxic = bags["label"].to_numpy() == 1
    n_cues = len(evidence)
    if not n_cues:
        return np.empty(0), float(
            np.log((is_toxic.sum() + 0.05) / ((~is_toxic).sum() + 0.95))
        )
    position_in_bag, cue_idx = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("sentence", "cue")
    )
    bag_idx = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cue"]).to_numpy()
    )
    upper_bounds = _weight_upper_bounds(evidence, is_toxic, bag_idx, cue_idx)
    bag_idx, position_in_bag, cue_idx = np.array([bag_idx, position_in_bag, cue_idx])[
        :, upper_bounds[cue_idx] > 0
    ]
    is_sentence_start = (np.diff(bag_idx, prepend=-1) != 0) | (
        np.diff(position_in_bag, prepend=-1) != 0
    )
    sentence_bag_idx = bag_idx[is_sentence_start]
    sentence_idx = np.cumsum(is_sentence_start) - 1

    weights = np.minimum(upper_bounds, 2.0)
    leak = np.array([-4.0])
    optimiser = Adam([weights, leak], rate=0.1)
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        logits = _BASE_LOGIT + np.bincount(
            sentence_idx, weights[cue_idx], len(sentence_bag_idx)
        )
        logits[rng.random(len(logits)) < _DROPOUT] = -np.inf
        hazards = np.minimum(
            _noisy_or_hazards(logits, sentence_bag_idx, len(bags), leak[0]), 50
        )
        bag_grad = np.where(is_toxic, -1 / np.expm1(hazards), 1.0)
        sentence_grad = bag_grad[sentence_bag_idx] * sigmoid(logits)
        optimiser.step(
            np.bincount(cue_idx, sentence_grad[sentence_idx], n_cues) + _SPARSITY,
            bag_grad.sum() * sigmoid(leak),
        )
        np.clip(weights, 0, upper_bounds, out=weights)
    return weights, float(leak[0])


def _score_batches(
    model: ToxicityModel, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cue_lookup = pd.Index(model.cues)
    for batch, texts in split_batches(batches):
        sentences, sentence_idx, cue_idx = _find_cues(texts, cue_lookup)
        logits = _BASE_LOGIT + np.bincount(sentence_idx, model.weights[cue_idx])
        doc_scores = -np.expm1(
            -_noisy_or_hazards(logits, sentences.owners, len(texts), model.leak)
        )

        sentence_scores = sigmoid(logits)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.owners, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        is_flagged = sentence_scores >= cutoffs[sentences.owners]
        spans = _build_sentence_spans(
            texts,
            Tokens(*(column[is_flagged] for column in sentences)),
            sentence_scores[is_flagged],
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": doc_scores, "sentences": spans}
        )


def _build_sentence_spans(
    texts: TextBatch, sentences: Tokens, scores: np.ndarray
) -> pa.ListArray:
    """Group the scored sentences by document, converting their byte offsets to character offsets."""
    continuations = np.flatnonzero(np.frombuffer(texts.data, np.uint8) >> 6 == 2)
    doc_start, start, end = (
        positions - np.searchsorted(continuations, positions)
        for positions in (
            texts.offsets[sentences.owners],
            sentences.starts,
            sentences.ends,
        )
    )
    sentence_texts = [
        texts.data[a:b].decode(errors="replace")
        for a, b in zip(sentences.starts, sentences.ends)
    ]
    fields = {
        "start": start - doc_start,
        "end": end - doc_start,
        "score": scores,
        "text": pa.array(sentence_texts, pa.string()),
    }
    return build_list_array(
        sentences.owners, pa.record_batch(fields).to_struct_array(), len(texts)
    )
