"""Document quality classification with a factorization machine over hashed words, text statistics and metadata.

Each feature has a weight and a latent vector, and the interaction between two features is the dot product of their
vectors (Rendle, 2010). The sum over all pairs is half the difference between the squared sum and the sum of
squares, so the cost per document is linear in its number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm.batches import (
    WORD_AND_PUNCTUATION_CLASSES,
    TextBatch,
    byte_classes,
    build_list_array,
    slice_by_bytes,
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

THRESHOLD = 0.5
NUM_HASH_BUCKETS = 1 << 14
FOLDS, HELD_OUT_FOLD = 3, 1

_PROSE_PUNCTUATION = ".,;:!?'\"()-"
_SYMBOLS = "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION)
_CHAR_CLASSES = (ascii_uppercase, digits, _PROSE_PUNCTUATION, _SYMBOLS, " \t", "\n")
_CHAR_CLASS_TABLE = byte_classes(*(char_class.encode() for char_class in _CHAR_CLASSES))
_NUM_STATISTICS = len(_CHAR_CLASSES) + 5
_METADATA_VALUE = 0.3
_STEPS, _BATCH_ROWS = 400, 64
# L2 penalties. Word features are regularized more strongly, as there are enough of them to overfit any sample.
_STATISTIC_PENALTY, _BUCKET_PENALTY = 1e-3, 1e-2


class Features(NamedTuple):
    """Document features: a dense matrix of statistics and a sparse matrix in coordinate format, sorted by row."""

    statistics: np.ndarray
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


class QualityModel(NamedTuple):
    """Model parameters. Columns of `weights` and `factors` are the hash buckets followed by the statistics."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def entries(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, column indices and values of all inputs, with the statistics standardized."""
        standardized = np.clip((features.statistics - self.centre) / self.spread, -6, 6)
        rows, columns = np.indices(standardized.shape).reshape(2, -1)
        return (
            np.concatenate([features.rows, rows]),
            np.concatenate([features.buckets, NUM_HASH_BUCKETS + columns]),
            np.concatenate([features.values, standardized.ravel()]),
        )

    def forward(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit, along with the per-factor sums needed to compute the gradient."""
        factor_sums = np.array(
            [np.bincount(rows, factor[columns] * values) for factor in self.factors]
        )
        sum_of_squares = np.bincount(
            rows, (self.factors**2).sum(axis=0)[columns] * values**2
        )
        linear = np.bincount(rows, self.weights[columns] * values)
        return (
            self.bias + linear + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 4,
    max_examples: int = 8_000,
) -> QualityModel:
    """Train a quality model on up to `max_examples` documents selected by `sample_labelled_documents`.

    Tasks reduce each document to at most `NUM_HASH_BUCKETS` word counts, regardless of its length. The metadata
    features always include the text's size bucket and encoding width. `metadata` lists additional columns: numeric
    columns are bucketed by order of magnitude, all others are categorical, and null is a separate category. With
    no training examples, the model scores every text 0.5.
    """
    schema = "doc_id long, label int, statistics array<double>, buckets array<short>, values array<float>"
    with workspace(documents.sparkSession) as scratch:
        metadata_buckets = _metadata_buckets(documents, metadata).alias("tags")
        sample = sample_labelled_documents(
            documents, labels, label, max_examples, scratch, metadata_buckets
        )
        examples = (
            sample.mapInArrow(_build_training_examples, schema)
            .toArrow()
            .sort_by("doc_id")
            .combine_chunks()
        )
    return _fit_factorization_machine(examples, tuple(metadata), rank)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and `score`, the probability that the document is high quality, without a shuffle.

    Null or empty text is scored as text with no words. Each row is scored independently on its full text, so null
    ids and duplicate rows are preserved. Extra columns are ignored unless they are in the model's metadata.
    """
    return documents.select("doc_id", _score_column(documents, model).alias("score"))


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    return documents.filter(_score_column(documents, model) >= threshold)


def fit_on_training_folds(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on two thirds of the corpus labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(FOLDS, HELD_OUT_FOLD)
    )
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), fit_on_training_folds(spark, data_dir)
    )
    return build_predictions(scored, in_fold(FOLDS, HELD_OUT_FOLD), THRESHOLD)


def _metadata_buckets(documents: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata feature to a bucket: the text's size bucket, its encoding width and the named columns."""

    def log2_bucket(column: Column) -> Column:
        return F.floor(F.log2(F.abs(column.cast("double")) + 1))

    def encode_column(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        return log2_bucket(F.col(name)) if is_numeric else F.col(name).cast("string")

    n_bytes = F.octet_length(text_or_empty())
    values = [
        log2_bucket(n_bytes),
        F.ceil(F.try_divide(n_bytes, F.length(text_or_empty()))),
        *map(encode_column, metadata),
    ]
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(index), value), F.lit(NUM_HASH_BUCKETS))
            for index, value in enumerate(values)
        )
    )


def _extract_features(texts: TextBatch, metadata_buckets: pa.ListArray) -> Features:
    """Extract features, weighting words by the square root of their relative frequency to give unit L2 norm."""
    starts, ends, text_indices = texts.tokens(WORD_AND_PUNCTUATION_CLASSES)
    flat_indices = text_indices * NUM_HASH_BUCKETS + (
        texts.lower().hashes(starts, ends) & (NUM_HASH_BUCKETS - 1)
    )
    nonzero_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, buckets = np.divmod(nonzero_indices, NUM_HASH_BUCKETS)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    char_classes = texts.classify(_CHAR_CLASS_TABLE)
    n_bytes = np.diff(texts.offsets)
    n_tokens = count_per_text(text_indices)
    # Smooth the denominators to avoid extreme ratios for texts of only two or three words.
    char_ratios = [
        count_per_text(texts.owners(np.flatnonzero(char_classes == n + 1)))
        / (n_bytes + 20)
        for n in range(len(_CHAR_CLASSES))
    ]
    adjacent_repeat_ratio = count_per_text(
        text_indices[1:][flat_indices[1:] == flat_indices[:-1]]
    ) / (n_tokens + 5)
    duplicate_token_ratio = (n_tokens - count_per_text(rows)) / (n_tokens + 5)
    short_token_ratio = count_per_text(text_indices[ends - starts <= 3]) / (
        n_tokens + 5
    )
    log_bytes_per_token = np.log((n_bytes + 25) / (n_tokens + 5))
    statistics = np.column_stack(
        [
            *char_ratios,
            adjacent_repeat_ratio,
            duplicate_token_ratio,
            short_token_ratio,
            log_bytes_per_token,
            np.log1p(n_bytes),
        ]
    )

    metadata_rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(metadata_buckets).to_numpy()
    )
    insert_positions = np.searchsorted(rows, metadata_rows)
    return Features(
        statistics,
        np.insert(rows, insert_positions, metadata_rows),
        np.insert(buckets, insert_positions, metadata_buckets.flatten().to_numpy()),
        np.insert(np.sqrt(counts / n_tokens[rows]), insert_positions, _METADATA_VALUE),
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in split_batches(batches):
        features = _extract_features(texts, batch["tags"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "statistics": pa.array(
                    list(features.statistics), pa.list_(pa.float64())
                ),
                "buckets": build_list_array(
                    features.rows, features.buckets.astype(np.int16), len(texts)
                ),
                "values": build_list_array(
                    features.rows, features.values.astype(np.float32), len(texts)
                ),
            }
        )


def _load_features(examples: pa.Table) -> Features:
    statistics, buckets, values = (
        pc.list_flatten(examples[name]).to_numpy()
        for name in ("statistics", "buckets", "values")
    )
    rows = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["buckets"]).to_numpy()
    )
    return Features(statistics.reshape(-1, _NUM_STATISTICS), rows, buckets, values)


def _fit_factorization_machine(
    examples: pa.Table, metadata: tuple[str, ...], rank: int
) -> QualityModel:
    """Fit the model by minimizing logistic loss over mini-batches sampled with a fixed seed."""
    n_features = NUM_HASH_BUCKETS + _NUM_STATISTICS
    bias = np.zeros(1)
    weights = np.zeros(n_features)
    factors = np.zeros((rank, n_features))
    if not len(examples):
        return QualityModel(
            metadata,
            np.zeros(_NUM_STATISTICS),
            np.ones(_NUM_STATISTICS),
            bias,
            weights,
            factors,
        )
    rng = np.random.default_rng(0)
    factors += rng.normal(0, 0.01, factors.shape)
    statistics = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, _NUM_STATISTICS)
    )
    model = QualityModel(
        metadata,
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.02,
        bias,
        weights,
        factors,
    )

    penalty = np.where(
        np.arange(n_features) < NUM_HASH_BUCKETS, _BUCKET_PENALTY, _STATISTIC_PENALTY
    )
    optimizer = Adam([bias, weights, factors], rate=0.03)
    for _ in range(_STEPS):
        batch = examples.take(
            rng.choice(len(examples), min(_BATCH_ROWS, len(examples)), replace=False)
        )
        rows, columns, values = model.entries(_load_features(batch))
        logits, factor_sums = model.forward(rows, columns, values)
        logit_grads = (sigmoid(logits) - batch["label"].to_numpy()) / len(batch)
        entry_grads = logit_grads[rows] * values
        interaction_grads = np.array(
            [
                np.bincount(columns, entry_grads * row_sums[rows], n_features)
                for row_sums in factor_sums
            ]
        )
        self_interaction_grads = factors * np.bincount(
            columns, entry_grads * values, n_features
        )
        weight_grads = np.bincount(columns, entry_grads, n_features)
        optimizer.step(
            logit_grads.sum(),
            weight_grads + penalty * weights,
            interaction_grads - self_interaction_grads + 3 * penalty * factors,
        )
    return model


def _score_column(documents: DataFrame, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
        feature_batches = (
            _extract_features(TextBatch.of(texts[rows]), metadata_buckets[rows])
            for rows in slice_by_bytes(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    sigmoid(model.forward(*model.entries(features))[0])
                    for features in feature_batches
                ]
            )
        )

    return quality_score(text_or_empty(), _metadata_buckets(documents, model.metadata))
