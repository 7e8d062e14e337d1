"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models, fitted on a target and a background corpus, share the same tokenization, vocabulary and smoothing.
A document's score is its mean per-token loss under the target model minus that under the background model.

Both use interpolated absolute discounting: P(w | v) = (c(v, w) - 1) / c(v) + backoff(v) P(w). Discounting a full
count prevents a training document from being rewarded for its own phrases. A token's loss is its backoff loss, which
needs only the vocabulary, minus a gain if the bigram is in the model. Tokens and bigrams are counted over both full
corpora and stored in DataFrames. The most frequent are broadcast, and the rest are looked up with joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    WORD_AND_PUNCTUATION_CLASSES,
    TextBatch,
    build_list_array,
    split_batches,
)
from tillhouse.llm.corpus import read_table, text_or_empty, workspace
from tillhouse.operators.lookup import filter_known_keys, lookup_join
from tillhouse.sources.scratch import ScratchDir, materialize

SIDES = ("target", "background")

# Hash of the end-of-document token, which is also the context for the next document's first token.
_BOUNDARY_ID = -1
# Id shared by all out-of-vocabulary tokens.
_UNKNOWN_ID = -2
_BIGRAM_KEY = ["context", "word"]
# Number of tokens a task buffers before emitting partial counts to Spark.
_TOKEN_BATCH_SIZE = 500_000
# Bigrams are counted, and later joined, one shard at a time. Each shard's shuffle files are released before the next.
_NUM_COUNT_SHARDS = 3
_NUM_JOIN_SHARDS = 6
_RARE_BIGRAM_COLUMNS = [f"rare{shard}" for shard in range(_NUM_JOIN_SHARDS)]


class BigramModelPair(NamedTuple):
    """The target and background models, stored with one column per side in each table.

    `head` holds the hashes of the most frequent tokens. A token's id is its index in `head`, which is cheaper to
    shuffle, or otherwise its hash. `tokens` holds the sum of the unigram and backoff losses for each id, since every
    token in a text appears once as a word and once as a context. `bigrams` holds the gain for each id pair that
    occurs at least twice.
    """

    head: np.ndarray
    tokens: DataFrame
    bigrams: DataFrame


def fit_matched_models(
    target: DataFrame,
    background: DataFrame,
    min_share: float = 0.0,
    max_broadcast: int = 1_000_000,
) -> BigramModelPair:
    """Fit both models by counting every token and bigram in the `text` column of each corpus.

    Tokens are case-sensitive words and runs of punctuation. The vocabulary has no size limit: it includes every token
    that, in either corpus, occurs at least twice and with a relative frequency of at least `min_share`. All others are
    counted and scored as a single unknown token. At most `max_broadcast` tokens are broadcast, which does not affect
    the scores. Null or empty text contributes only a boundary token, and an empty corpus yields a uniform model.
    """
    spark = target.sparkSession
    with workspace(spark) as scratch:
        corpora = [
            corpus.select(text_or_empty().alias("text"))
            for corpus in (target, background)
        ]
        corpora[0] = scratch.save(corpora[0])
        sum_aggs = {side: F.coalesce(F.sum(side), F.lit(0)) for side in SIDES}
        vocab, totals = scratch.save_measured(
            _count_ngrams(corpora, ["token"], lambda: _token_counts), **sum_aggs
        )
        meets_min_count = [
            F.col(side) >= max(2, min_share * totals[side]) for side in SIDES
        ]
        vocab = vocab.where(meets_min_count[0] | meets_min_count[1]).withColumn(
            "octave", _frequency_bucket()
        )
        vocab, vocab_stats = scratch.save_measured(vocab, size=F.count("*"), **sum_aggs)

        is_frequent = F.col("octave") >= _min_broadcast_bucket(vocab, max_broadcast)
        head = np.sort(
            vocab.where(is_frequent).select("token").toArrow()["token"].to_numpy()
        )
        head_bc = spark.sparkContext.broadcast(head)
        in_head = _both_in_head(len(head))
        shard_counts = (
            _count_ngrams(
                corpora, _BIGRAM_KEY, partial(_bigram_counter, head_bc, shard)
            )
            for shard in range(_NUM_COUNT_SHARDS)
        )
        # Keep singleton bigrams outside the head, as their counts may add up once mapped to the unknown token.
        is_repeated = F.greatest(*SIDES) > 1
        bigrams = reduce(
            DataFrame.union,
            (scratch.save(df.where(is_repeated | ~in_head)) for df in shard_counts),
        )
        tail_bigrams = _mark_unknown(
            bigrams.where(~in_head),
            vocab.where(~is_frequent).select("token"),
            len(head),
        )
        tail_bigrams = scratch.save(
            _summed(tail_bigrams, _BIGRAM_KEY).where(is_repeated)
        )
        head_bigrams = bigrams.where(in_head)

        unknown_counts = spark.range(1).select(
            F.lit(_UNKNOWN_ID),
            *(F.lit(totals[side] - vocab_stats[side]) for side in SIDES),
        )
        counts = (
            vocab.mapInArrow(partial(_encode_token_batches, head_bc), vocab.schema)
            .select("token", *SIDES)
            .union(unknown_counts)
        )
        smoothed_totals = {
            side: totals[side] + vocab_stats["size"] + 1 for side in SIDES
        }
        weights = scratch.save(
            _token_weights(counts, head_bigrams.union(tail_bigrams), smoothed_totals)
        )
        gains = _compute_log_gains(head_bigrams, tail_bigrams, weights, len(head))
        return BigramModelPair(
            head, materialize(weights.select("token", *SIDES)), materialize(gains)
        )


def score_cross_entropy(
    documents: DataFrame, models: BigramModelPair, max_broadcast: int = 1_000_000
) -> DataFrame:
    """Return doc_id, n_tokens, both mean losses in nats, and their difference as `score` for each row.

    Lower scores are closer to the target corpus. At most `max_broadcast` bigrams are broadcast, which does not affect
    the result. The end of a document counts as a token, so null or empty text has one token. Null ids and duplicate
    rows are preserved, and other columns are ignored.
    """
    spark = documents.sparkSession
    size = len(models.head)
    with workspace(spark) as scratch:
        bigrams = models.bigrams.where(_both_in_head(size)).withColumn(
            "key", F.col("context") * size + F.col("word")
        )
        is_frequent = F.col("octave") >= _min_broadcast_bucket(bigrams, max_broadcast)
        frequent_bigrams = bigrams.where(is_frequent).select("key", *SIDES).toArrow()
        gains = np.array([frequent_bigrams[side].to_numpy() for side in SIDES])
        token_losses = _collect_head_columns(models.tokens, size, SIDES)
        tables = spark.sparkContext.broadcast(
            (models.head, token_losses, frequent_bigrams["key"].to_numpy(), gains)
        )

        texts = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        schema = "doc_id long, n_tokens long, target double, background double"
        schema += "".join(
            f", {name} array<long>" for name in [*_RARE_BIGRAM_COLUMNS, *_BIGRAM_KEY]
        )
        # Materialize the nondeterministic row ids so that a task retry cannot change them.
        partial_losses = texts.mapInArrow(
            partial(_compute_partial_losses, tables), schema
        ).withColumn("row_no", F.monotonically_increasing_id())
        partial_losses = scratch.save(partial_losses)
        tail_gains = _tail_gains(
            partial_losses.select("row_no", F.inline(F.arrays_zip(*_BIGRAM_KEY))),
            models,
            scratch,
        )
        rare_bigrams = bigrams.where(~is_frequent).select("key", *SIDES)
        shard_gains = (
            scratch.save(_rare_gains(partial_losses, rare_bigrams, shard))
            for shard in range(_NUM_JOIN_SHARDS)
        )
        total_gains = (
            reduce(DataFrame.union, shard_gains, tail_gains)
            .groupBy("row_no")
            .agg(*(F.sum(side).alias(f"{side}_gain") for side in SIDES))
        )
        losses = {
            f"{side}_loss": (F.col(side) - F.coalesce(f"{side}_gain", F.lit(0)))
            / F.col("n_tokens")
            for side in SIDES
        }
        scored = (
            partial_losses.join(total_gains, "row_no", "left")
            .withColumns(losses)
            .select("doc_id", "n_tokens", *losses)
        )
        return materialize(
            scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )


def cross_entropy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, using those labelled high quality as the target and the full corpus as the background."""
    documents = read_table(spark, data_dir, "documents")
    positive_labels = read_table(spark, data_dir, "labels").where(F.col("quality") == 1)
    models = fit_matched_models(
        filter_known_keys(documents, positive_labels, "doc_id"), documents
    )
    return score_cross_entropy(documents, models)


def _hash_tokens(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and text index, appending a boundary token to each text."""
    starts, ends, text_indices = texts.tokens(WORD_AND_PUNCTUATION_CLASSES)
    text_ends = np.searchsorted(starts, texts.offsets[1:])
    return np.insert(texts.hashes(starts, ends), text_ends, _BOUNDARY_ID), np.insert(
        text_indices, text_ends, range(len(texts))
    )


def _lookup_token_ids(
    head: pd.Index, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's id and its index in `head` (-1 if absent)."""
    head_indices = head.get_indexer(hashes)
    return np.where(head_indices < 0, hashes, head_indices), head_indices


def _encode_token_batches(
    head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(head.value)
    for batch in batches:
        yield batch.set_column(
            0, "token", pa.array(_lookup_token_ids(index, batch["token"].to_numpy())[0])
        )


def _in_head(column: str, size: int) -> Column:
    return F.col(column).between(0, size - 1)


def _both_in_head(size: int) -> Column:
    return _in_head("context", size) & _in_head("word", size)


def _collect_head_columns(
    tokens: DataFrame, size: int, columns: tuple[str, ...]
) -> np.ndarray:
    """Collect the head tokens' values into an array with one row per entry in `columns` and one column per id."""
    head = tokens.where(_in_head("token", size)).select("token", *columns).toArrow()
    order = np.argsort(head["token"].to_numpy())
    return np.array([head[column].to_numpy()[order] for column in columns])


def _token_counts(hashes: np.ndarray) -> list[np.ndarray]:
    return list(np.unique(hashes, return_counts=True))


def _bigram_counter(
    head: Broadcast, share: int
) -> Callable[[np.ndarray], list[np.ndarray]]:
    return partial(_bigram_counts, pd.Index(head.value), share)


def _bigram_counts(head: pd.Index, share: int, words: np.ndarray) -> list[np.ndarray]:
    """Return the context, word and count arrays for the bigrams in shard number `share`.

    Tokens outside the head get temporary codes local to this call, so each bigram can be packed into one integer.
    """
    contexts = np.roll(words, 1)
    shard_positions = np.flatnonzero(
        ((contexts >> 1) ^ words) % _NUM_COUNT_SHARDS == share
    )
    hashes = np.concatenate([contexts[shard_positions], words[shard_positions]])
    codes = head.get_indexer(hashes)
    tail_codes, tail_hashes = pd.factorize(hashes[codes < 0])
    codes[codes < 0] = len(head) + tail_codes
    ids = np.concatenate([np.arange(len(head)), tail_hashes])
    context_codes, word_codes = np.split(codes, 2)
    keys, counts = np.unique(context_codes * len(ids) + word_codes, return_counts=True)
    return [ids[keys // len(ids)], ids[keys % len(ids)], counts]


def _count_ngrams(
    corpora: list[DataFrame],
    key: list[str],
    counter_factory: Callable[[], Callable[[np.ndarray], list[np.ndarray]]],
) -> DataFrame:
    """Count occurrences of each `key` per side. Each task calls `counter_factory` once to get its counting function."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_keys, buffer = counter_factory(), []
        for _, texts in split_batches(batches):
            buffer.append(_hash_tokens(texts)[0])
            if sum(map(len, buffer)) >= _TOKEN_BATCH_SIZE:
                yield pa.record_batch(count_keys(np.concatenate(buffer)), names=names)
                buffer = []
        if buffer:
            yield pa.record_batch(count_keys(np.concatenate(buffer)), names=names)

    names = [*key, "count"]
    target, background = (
        corpus.mapInArrow(
            count_partition, ", ".join(f"{name} long" for name in names)
        ).select(
            *key,
            *(
                (F.col("count") * int(side == corpus_side)).alias(side)
                for side in SIDES
            ),
        )
        for corpus_side, corpus in zip(SIDES, corpora)
    )
    return _summed(target.union(background), key)


def _summed(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(side).alias(side) for side in SIDES))


def _mark_unknown(bigrams: DataFrame, tail_vocab: DataFrame, size: int) -> DataFrame:
    """Map tokens found in neither the head nor `tail_vocab` to the unknown id.

    Each bigram must have at least one token outside the head. Extra columns of `tail_vocab` are joined on the
    context, or on the word if the context is in the head.
    """
    tail_vocab = tail_vocab.withColumn("known", F.lit(True))
    resolved_id = F.when(F.col("known"), F.col("token")).otherwise(_UNKNOWN_ID)
    context_in_head = _in_head("context", size)
    needs_one_lookup = context_in_head | _in_head("word", size)
    tail_only = bigrams.where(~needs_one_lookup).withColumn("token", F.col("word"))
    tail_only = (
        lookup_join(tail_only, tail_vocab, "token")
        .withColumn("word", resolved_id)
        .select(bigrams.columns)
    )
    join_key = F.when(context_in_head, F.col("word")).otherwise(F.col("context"))
    keyed_bigrams = (
        bigrams.where(needs_one_lookup).union(tail_only).withColumn("token", join_key)
    )
    id_cols = {
        "context": F.when(context_in_head, F.col("context")).otherwise(resolved_id),
        "word": F.when(context_in_head, resolved_id).otherwise(F.col("word")),
    }
    return (
        lookup_join(
            keyed_bigrams,
            tail_vocab,
            "token",
            skew_of=bigrams.withColumn("token", join_key),
        )
        .withColumns(id_cols)
        .drop("token", "known")
    )


def _token_weights(
    counts: DataFrame, bigrams: DataFrame, smoothed_totals: dict[str, int]
) -> DataFrame:
    """Compute each token's unigram probability, count mass freed by discounting its bigrams, and loss, per side."""
    discounted_totals = bigrams.groupBy(F.col("context").alias("token")).agg(
        *(F.sum(_discounted_count(side)).alias(f"{side}_kept") for side in SIDES)
    )
    columns = []
    for side in SIDES:
        unigram_prob = (F.col(side) + 1) / smoothed_totals[side]
        context_count = F.greatest(side, F.lit(1))
        freed_mass = (context_count - F.coalesce(f"{side}_kept", F.lit(0))).cast(
            "double"
        )
        loss = -F.log(unigram_prob * freed_mass / context_count)
        columns += [
            unigram_prob.alias(f"{side}_unigram"),
            freed_mass.alias(f"{side}_freed"),
            loss.alias(side),
        ]
    return counts.join(discounted_totals, "token", "left").select("token", *columns)


def _compute_log_gains(
    head_bigrams: DataFrame, tail_bigrams: DataFrame, weights: DataFrame, size: int
) -> DataFrame:
    """Compute each bigram's log ratio of model probability to backoff probability, and its frequency bucket `octave`."""
    freed_cols, unigram_cols, backoff_cols = (
        tuple(f"{side}_{suffix}" for side in SIDES)
        for suffix in ("freed", "unigram", "backed_off")
    )
    broadcast = weights.sparkSession.sparkContext.broadcast
    freed_bc, unigrams_bc = (
        broadcast(_collect_head_columns(weights, size, names))
        for names in (freed_cols, unigram_cols)
    )

    def add_backoff_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                freed_bc.value[:, batch["context"].to_numpy()]
                * unigrams_bc.value[:, batch["word"].to_numpy()]
            )
            yield pa.record_batch(
                [*batch.columns, *counts], names=[*batch.schema.names, *backoff_cols]
            )

    schema = ", ".join(
        [
            *(f"{name} long" for name in head_bigrams.columns),
            *(f"{name} double" for name in backoff_cols),
        ]
    )
    joined = tail_bigrams
    for join_key, names in zip(_BIGRAM_KEY, (freed_cols, unigram_cols)):
        joined = lookup_join(
            joined,
            weights.select(F.col("token").alias(join_key), *names),
            join_key,
            "inner",
            skew_of=tail_bigrams,
        )
    joined = joined.select(
        *head_bigrams.columns,
        *(F.col(a) * F.col(b) for a, b in zip(freed_cols, unigram_cols)),
    )
    gains = (
        F.log1p(_discounted_count(side) / F.col(f"{side}_backed_off"))
        .cast("float")
        .alias(side)
        for side in SIDES
    )
    return (
        head_bigrams.mapInArrow(add_backoff_counts, schema)
        .union(joined)
        .select(*_BIGRAM_KEY, _frequency_bucket().alias("octave"), *gains)
    )


def _discounted_count(side: str) -> Column:
    return F.greatest(F.col(side) - 1, F.lit(0))


def _frequency_bucket() -> Column:
    return F.log2(F.col("target") + F.col("background")).cast("int")


def _min_broadcast_bucket(table: DataFrame, max_broadcast: int) -> int:
    """Return the lowest frequency bucket with at most `max_broadcast` rows at or above it."""
    for bucket, row_count in sorted(
        table.groupBy("octave").count().collect(), reverse=True
    ):
        max_broadcast -= row_count
        if max_broadcast < 0:
            return bucket + 1
    return 0


def _compute_partial_losses(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's partial losses from the broadcast tables, along with the bigrams that still need a join.

    Rare bigrams within the head are emitted as keys, by shard. Those outside it are emitted as `context` and `word`.
    """
    head, token_losses, frequent_keys, gains = tables.value
    head = pd.Index(head)
    frequent_keys = pd.Index(frequent_keys)
    token_losses, gains = (
        np.pad(table, ((0, 0), (0, 1))) for table in (token_losses, gains)
    )
    for batch, texts in split_batches(batches):
        hashes, text_indices = _hash_tokens(texts)
        ids, words = _lookup_token_ids(head, hashes)
        contexts = np.roll(words, 1)
        is_tail = (contexts < 0) | (words < 0)
        keys = np.where(is_tail, -1, contexts * len(head) + words)
        gain_indices = frequent_keys.get_indexer(keys)
        losses = {
            side: np.bincount(
                text_indices, token_losses[i][words] - gains[i][gain_indices]
            )
            for i, side in enumerate(SIDES)
        }
        shards = np.where((gain_indices < 0) & ~is_tail, keys % _NUM_JOIN_SHARDS, -1)
        unresolved = {
            name: (keys, np.flatnonzero(shards == shard))
            for shard, name in enumerate(_RARE_BIGRAM_COLUMNS)
        }
        unresolved |= {"context": (np.roll(ids, 1), is_tail), "word": (ids, is_tail)}
        list_arrays = {
            name: build_list_array(text_indices[selector], values[selector], len(texts))
            for name, (values, selector) in unresolved.items()
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.bincount(text_indices),
                **losses,
                **list_arrays,
            }
        )


def _rare_gains(
    partial_losses: DataFrame, rare_bigrams: DataFrame, share: int
) -> DataFrame:
    """Sum the gains per `row_no` of the non-broadcast head bigrams in shard number `share`."""
    lookup_keys = partial_losses.select(
        "row_no", F.explode(_RARE_BIGRAM_COLUMNS[share]).alias("key")
    )
    shard_bigrams = rare_bigrams.where(F.col("key") % _NUM_JOIN_SHARDS == share)
    return _summed(
        lookup_keys.join(shard_bigrams.hint("shuffle_hash"), "key"), ["row_no"]
    )


def _tail_gains(
    bigrams: DataFrame, models: BigramModelPair, scratch: ScratchDir
) -> DataFrame:
    """Sum the gains per `row_no` of bigrams with tokens outside the head, minus the losses of those tokens."""
    size = len(models.head)
    unknown_losses = models.tokens.where(F.col("token") == _UNKNOWN_ID).collect()[0]
    bigrams = _mark_unknown(
        bigrams, models.tokens.where(~_in_head("token", size)), size
    )
    losses = (
        F.when(_in_head("context", size), 0.0)
        .otherwise(F.coalesce(side, F.lit(unknown_losses[side])))
        .alias(f"{side}_loss")
        for side in SIDES
    )
    bigrams = scratch.save(bigrams.select("row_no", *_BIGRAM_KEY, *losses))
    bigrams = lookup_join(
        bigrams, models.bigrams.where(~_both_in_head(size)), _BIGRAM_KEY
    )
    net_gains = {
        side: F.coalesce(side, F.lit(0.0)) - F.col(f"{side}_loss") for side in SIDES
    }
    return scratch.save(_summed(bigrams.withColumns(net_gains), ["row_no"]))
