"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A suffix with an LPF of at least `min_bytes` starts a duplicate of earlier text. Detecting this only requires the
suffixes whose first `min_bytes` bytes have the same minimizer, so the corpus suffix array is built in shards:

1. Split texts into pieces, which are runs of suffixes with the same minimizer. Only their locations are shuffled.
2. Drop pieces with a unique minimizer, which cannot be duplicates. Fetch the text of the rest and shard them.
3. In each shard, sort the suffixes bytewise and report the duplicates and the earlier occurrences they match.
4. Salt any minimizer with too many pieces for one shard. Suffixes with no earlier match in their salted partition
   are split again using minimizers of longer n-grams, then go through steps 2 to 4 again.

Hashes are only used for shard assignment, so the result is exact.

The minimum passage length can also be given in words. `find_repeated_passages` runs the same steps on word-level
suffixes. `deduplicate_passages` only needs the word n-grams that are too short for its byte-level search, and
matches those by SHA-256 digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import WORD_CLASSES, TextBatch, enumerate_runs, split_batches
from tillhouse.llm.corpus import (
    KEY,
    KEY_FIELDS,
    key_columns,
    join_one_row_per_key,
    pack_rows,
    read_table,
    text_or_empty,
    workspace,
)
from tillhouse.llm.expressions import let, array_or_empty, total
from tillhouse.llm.minimizers import MinimizerRuns, cut_pieces, recut_pieces
from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.llm.windows import Windows
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import shuffle_partitions
from tillhouse.sources.scratch import ScratchDir, materialize

# Match statuses that a shard can report for a run of suffixes.
_LATER_COPY, _COPIED, _UNDECIDED = 0, 1, 2
# Each additional pass divides the number of n-grams per window by this factor, until a window is a single n-gram.
_NARROWING = 20
# Ratio of the maximum unsplit size to the target size of a shard, or of one partition of a salted minimizer.
_HEADROOM = 4
_LOCATION_FIELDS = f"{KEY_FIELDS}, start long, size long"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    max_shard_pieces: int = 1024,
) -> DataFrame:
    """Return `KEY` and the maximal UTF-8 byte `spans` to remove (end-exclusive) for each document that has any.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs elsewhere, in the same or
    another document. With `keep_first`, the other occurrence must be earlier by id and position. Matches never
    cross document boundaries. Rows with the same id and text count as one document, and id ties are broken by a
    hash of the text. `max_shard_pieces` bounds task memory and does not affect the result.
    """
    if min_bytes < 1 or max_shard_pieces < 2 * _HEADROOM:
        raise ValueError(
            f"min_bytes must be at least 1, and shard_pieces at least {2 * _HEADROOM}"
        )
    return _find_spans(
        documents, Windows.of_bytes(min_bytes), keep_first, max_shard_pieces
    )


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = 51,
    keep_first: bool = True,
    max_shard_pieces: int = 1024,
) -> DataFrame:
    """Like `find_repeated_spans`, but find repeated sequences of `min_words` words, regardless of byte length.

    Words are runs of ASCII letters, digits and non-ASCII characters. Two sequences match if their bytes are
    identical from the start of the first word to the end of the last.
    """
    if min_words < 2 or max_shard_pieces < 2 * _HEADROOM:
        raise ValueError(
            f"min_words must be at least 2, and shard_pieces at least {2 * _HEADROOM}"
        )
    return _find_spans(
        documents, Windows.of_words(min_words), keep_first, max_shard_pieces
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's doc_id, n_bytes, `spans` from `find_repeated_spans`, and remaining bytes as `kept`.

    If `passage_words` is set, add the spans from `find_repeated_passages` as `passages`. They do not affect `kept`.

    Null text is treated as empty and null ids are preserved. Duplicate rows get identical results, and other
    columns are ignored.
    """
    texts = documents.select(
        *key_columns(), "doc_id", text_or_empty().cast("binary").alias("text")
    )
    with_spans = texts.join(
        find_repeated_spans(documents, min_bytes, keep_first), KEY, "left"
    )
    remaining_bytes = let(
        F.col("text"), lambda data: _remove_spans(data, array_or_empty("spans"))
    ).cast("binary")
    n_bytes = F.length("text").cast("long")
    columns = [
        "doc_id",
        n_bytes.alias("n_bytes"),
        array_or_empty("spans").alias("spans"),
        remaining_bytes.alias("kept"),
    ]
    if passage_words is not None:
        passages = find_repeated_passages(documents, passage_words, keep_first)
        with_spans = with_spans.join(
            passages.withColumnRenamed("spans", "passages"), KEY, "left"
        )
        columns.append(array_or_empty("passages").alias("passages"))
    return with_spans.select(columns)


def deduplicate_passages(
    documents: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each passage from `text`, preserving all columns.

    A passage is `min_bytes` bytes or, if `min_words` is set, that many consecutive words of any byte length.
    Words are runs of ASCII letters, digits and non-ASCII characters.

    Characters that only partly overlap a span are retained, so the text remains valid UTF-8. Rows reduced to
    nothing but whitespace are dropped. Rows with nothing to remove are unchanged, even if the text is null or
    empty. Duplicate rows get identical results.
    """
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    spans = find_repeated_spans(documents, min_bytes)
    if min_words:
        spans = _with_short_passages(spans, documents, min_bytes, min_words)
    with_spans = pack_rows(documents).join(spans, KEY, "left")
    deduplicated_text = let(
        text_or_empty("row.text").cast("binary"),
        lambda data: _remove_spans(data, _align_spans_to_characters(data)),
    )
    is_unchanged = F.isnull("spans")
    updated_row = F.col("row").withField(
        "text",
        F.when(is_unchanged, F.col("row.text").cast("string")).otherwise(
            deduplicated_text
        ),
    )
    return (
        with_spans.withColumn("row", updated_row)
        .filter(is_unchanged | F.col("row.text").rlike(r"\S"))
        .select("row.*")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings, including the first, and hash the remaining bytes.

    Fifty words are often shorter than 400 bytes, so `n_passage_bytes` and `n_passages` measure all repeated
    passages of over fifty words, whether or not they were long enough to be removed.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), keep_first=False, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (total(F.col("spans.end")) - total(F.col("spans.start"))).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (total(F.col("passages.end")) - total(F.col("passages.start"))).alias(
            "n_passage_bytes"
        ),
        F.size("passages").cast("long").alias("n_passages"),
    )


def _find_spans(
    documents: DataFrame, windows: Windows, keep_first: bool, max_shard_pieces: int
) -> DataFrame:
    texts = documents.select(
        *key_columns(), text_or_empty().cast("binary").alias("text")
    )
    anchor_length = min(windows.symbols.RARE_GRAM, (windows.length + 1) // 2)
    ngrams_per_window = windows.length - anchor_length + 1
    split_fn = partial(cut_pieces, gram=anchor_length, seed=0)
    with workspace(documents.sparkSession) as scratch:
        locations = scratch.save(
            _split_into_pieces(
                texts.withColumn("start", F.lit(0)), windows, split_fn, with_text=False
            )
        )
        locations, has_skew = _assign_shards(locations, max_shard_pieces, scratch)
        findings = [
            scratch.save(
                _search_shards(_attach_text(locations, texts, scratch), windows)
            )
        ]
        while has_skew:
            undecided, ngrams_per_window = findings[-1].filter(
                F.col("finding") == _UNDECIDED
            ), ceil(ngrams_per_window / _NARROWING)
            split_fn = partial(
                recut_pieces,
                gram=windows.length - ngrams_per_window + 1,
                anchor=anchor_length,
                seed=len(findings),
            )
            pieces = scratch.save(
                _split_into_pieces(undecided, windows, split_fn, with_text=True)
            )
            pieces, has_skew = _assign_shards(pieces, max_shard_pieces, scratch)
            findings.append(scratch.save(_search_shards(pieces, windows)))

        should_remove = F.col("finding").isin(
            [_LATER_COPY] if keep_first else [_LATER_COPY, _COPIED]
        )
        ranges_to_remove = reduce(DataFrame.union, findings).filter(should_remove)
        return materialize(
            _merge_spans(
                ranges_to_remove.withColumn("end", F.col("start") + F.col("size"))
            )
        )


def _split_into_pieces(
    segments: DataFrame,
    windows: Windows,
    split_fn: Callable[..., Iterator[MinimizerRuns]],
    with_text: bool,
) -> DataFrame:
    """Split `text` segments, each at offset `start` in its document, into runs of windows using `split_fn`."""
    window_length = windows.length

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in split_batches(batches):
            symbols = windows.symbols(texts)
            if not (blocks := list(split_fn(symbols.for_sharding(), window_length))):
                continue
            text_indices, run_offsets, window_counts, minimizers = map(
                np.concatenate, zip(*blocks)
            )
            starts, ends = symbols.byte_ranges(
                symbols.offsets[text_indices] + run_offsets,
                window_counts + window_length - 1,
            )
            columns = _location_columns(
                batch, text_indices, starts - texts.offsets[text_indices], ends - starts
            ) | {"minimizer": minimizers}
            if with_text:
                columns["text"] = _extract_byte_ranges(texts, starts, ends)
            yield pa.record_batch(columns)

    return segments.mapInArrow(
        extract_pieces,
        f"{_LOCATION_FIELDS}, minimizer long" + (", text binary" if with_text else ""),
    )


def _attach_text(
    locations: DataFrame, texts: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add `text` to each piece. Pieces are grouped by document first, so each document is joined only once."""
    distinct_pieces = F.collect_set(
        F.struct("start", "size", "minimizer", "shard", "split")
    )
    pieces_by_doc = locations.groupBy(KEY).agg(
        distinct_pieces.alias("wanted"),
        (F.count("*") / F.size(distinct_pieces)).alias("n_rows"),
    )

    def with_text(data: Column, piece: Column) -> Column:
        return piece.withField(
            "text",
            F.substring(
                data, (piece["start"] + 1).cast("int"), piece["size"].cast("int")
            ),
        )

    pieces = let(
        F.col("text"),
        lambda data: F.transform("wanted", lambda piece: with_text(data, piece)),
    )
    return join_one_row_per_key(texts, scratch.save(pieces_by_doc)).select(
        *KEY, F.inline(pieces)
    )


def _assign_shards(
    pieces: DataFrame, max_shard_pieces: int, scratch: ScratchDir
) -> tuple[DataFrame, bool]:
    """Return the pieces with a shared minimizer, adding `shard` and a `split` flag, and whether any was split."""
    counts = pieces.groupBy("minimizer").count().filter("count > 1")
    is_split = F.col("count") > max_shard_pieces
    counts, metrics = scratch.save_measured(
        counts, pieces=F.sum("count"), split=F.count_if(is_split)
    )
    n_shards = 1 + (metrics["pieces"] or 0) * _HEADROOM // max_shard_pieces
    n_salts = F.when(
        is_split, F.ceil(F.col("count") * _HEADROOM / max_shard_pieces)
    ).otherwise(1)
    salt = F.pmod(F.xxhash64(*KEY, "start", "minimizer"), n_salts)
    shard = F.pmod(
        F.pmod(F.xxhash64("minimizer"), F.lit(n_shards)) + salt, F.lit(n_shards)
    )
    sharded = lookup_join(pieces, counts, "minimizer", "inner").withColumns(
        {"shard": shard, "split": is_split}
    )
    return sharded.drop("count"), metrics["split"] > 0


def _search_shards(pieces: DataFrame, windows: Windows) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_pieces(
            shard.sort_by([(name, "ascending") for name in (*KEY, "start")]), windows
        )

    # Round-robin assignment balances shards across tasks more evenly than hash partitioning.
    n_partitions = shuffle_partitions(pieces.sparkSession)
    partitioned = pieces.withColumn(
        "task", (F.col("shard") % n_partitions).cast("int")
    ).repartitionById(n_partitions, "task")
    return partitioned.groupBy("task", "shard").applyInArrow(
        search_shard, f"{_LOCATION_FIELDS}, finding int, text binary"
    )


def _search_pieces(pieces: pa.Table, windows: Windows) -> pa.Table:
    """Find duplicates among pieces that are sorted in corpus order.

    Only the first of a set of identical pieces needs to enter the suffix array, and only if its minimizer may also
    occur in a piece with different text.
    """
    encoded_text = pc.dictionary_encode(pieces["text"].combine_chunks())
    _, first_indices, counts = np.unique(
        encoded_text.indices.to_numpy(), return_index=True, return_counts=True
    )
    exact_matches = {
        _LATER_COPY: np.setdiff1d(np.arange(len(pieces)), first_indices),
        _COPIED: first_indices[counts > 1],
    }
    sizes = pieces["size"].to_numpy()
    findings = [
        _build_findings_table(finding, _location_columns(pieces, rows, 0, sizes[rows]))
        for finding, rows in exact_matches.items()
    ]

    _, minimizer_indices, distinct_text_counts = np.unique(
        pieces["minimizer"].to_numpy()[first_indices],
        return_inverse=True,
        return_counts=True,
    )
    may_overlap = (distinct_text_counts[minimizer_indices] > 1) | pieces[
        "split"
    ].to_numpy()[first_indices]
    if may_overlap.any():
        findings.extend(
            _search_suffixes(pieces.take(first_indices[may_overlap]), windows)
        )
    return pa.concat_tables(findings)


def _search_suffixes(pieces: pa.Table, windows: Windows) -> Iterator[pa.Table]:
    texts = TextBatch.of(pieces["text"])
    symbols = windows.symbols(texts)
    window_length = windows.length
    piece_indices, window_offsets = enumerate_runs(
        np.diff(symbols.offsets) - window_length + 1
    )
    positions = symbols.offsets[piece_indices] + window_offsets
    suffix_array = SuffixArray(symbols.codes(), positions, window_length)
    match_lengths, match_positions = suffix_array.longest_previous_factors()
    is_later_copy, is_copied = np.zeros((2, symbols.offsets[-1]), bool)
    is_later_copy[suffix_array.positions[match_lengths == window_length]] = True
    is_copied[match_positions[match_lengths == window_length]] = True
    is_later_copy = is_later_copy[positions]
    is_copied = is_copied[positions]

    is_split = pieces["split"].to_numpy()[piece_indices]
    masks = {
        _LATER_COPY: is_later_copy,
        _COPIED: is_copied & ~is_later_copy,
        _UNDECIDED: is_split & ~is_later_copy,
    }
    for finding, mask in masks.items():
        is_run_start = mask & ((window_offsets == 0) | ~np.roll(mask, 1))
        run_lengths = np.bincount(np.cumsum(is_run_start)[mask] - 1)
        starts, ends = symbols.byte_ranges(
            positions[is_run_start], run_lengths + window_length - 1
        )
        locations = _location_columns(
            pieces,
            piece_indices[is_run_start],
            starts - texts.offsets[piece_indices[is_run_start]],
            ends - starts,
        )
        yield _build_findings_table(
            finding,
            locations,
            (
                _extract_byte_ranges(texts, starts, ends)
                if finding == _UNDECIDED
                else None
            ),
        )


def _build_findings_table(
    finding: int, locations: dict, text: pa.Array | None = None
) -> pa.Table:
    n_rows = len(locations["start"])
    text = pa.nulls(n_rows, pa.binary()) if text is None else text
    return pa.table(
        locations | {"finding": np.full(n_rows, finding, np.int32), "text": text}
    )


def _location_columns(
    segments: pa.Table | pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray,
) -> dict:
    """Build the `_LOCATION_FIELDS` columns for ranges starting `offsets` bytes into the given `rows` of `segments`."""
    keys = {name: segments[name].take(rows) for name in KEY}
    return keys | {"start": segments["start"].to_numpy()[rows] + offsets, "size": sizes}


def _extract_byte_ranges(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return pa.array(
        [texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _with_short_passages(
    spans: DataFrame, documents: DataFrame, min_bytes: int, min_words: int
) -> DataFrame:
    """Extend `spans` with the later occurrences of all `min_words`-word n-grams shorter than `min_bytes` bytes."""

    def hash_short_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in split_batches(batches):
            starts, ends, text_indices = texts.tokens(WORD_CLASSES)
            ends, end_text_indices = (
                ends[min_words - 1 :],
                text_indices[min_words - 1 :],
            )
            starts, text_indices = starts[: len(ends)], text_indices[: len(ends)]
            is_short = (text_indices == end_text_indices) & (ends - starts < min_bytes)
            starts, ends, text_indices = (
                starts[is_short],
                ends[is_short],
                text_indices[is_short],
            )
            digests = [
                sha256(texts.data[start:end]).digest()
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            columns = {name: batch[name].take(text_indices) for name in KEY}
            columns |= {
                "start": starts - texts.offsets[text_indices],
                "end": ends - texts.offsets[text_indices],
            }
            yield pa.record_batch(columns | {"digest": pa.array(digests, pa.binary())})

    texts = documents.select(
        *key_columns(), text_or_empty().cast("binary").alias("text")
    )
    location = F.struct(*KEY, "start")
    with workspace(documents.sparkSession) as scratch:
        ngrams = scratch.save(
            texts.mapInArrow(
                hash_short_ngrams, f"{KEY_FIELDS}, start long, end long, digest binary"
            )
        )
        first_occurrences = ngrams.groupBy("digest").agg(
            F.min(location).alias("first"), F.max(location).alias("last")
        )
        first_occurrences = scratch.save(
            first_occurrences.filter(F.col("first") != F.col("last")).drop("last")
        )
        duplicates = lookup_join(ngrams, first_occurrences, "digest", "inner").filter(
            location != F.col("first")
        )
        ranges = spans.select(*KEY, F.inline("spans")).union(
            duplicates.select(*KEY, "start", "end").distinct()
        )
        return materialize(_merge_spans(ranges))


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent [`start`, `end`) byte ranges into maximal spans."""
    doc_window = Window.partitionBy(KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.select(*KEY, "start", "end")
        .withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("span_no", F.count_if("after_gap").over(doc_window))
        .groupBy(*KEY, "span_no")
        .agg(
            F.struct(
                F.min("start").cast("int").alias("start"),
                F.max("end").cast("int").alias("end"),
            ).alias("span")
        )
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted `spans` as a string. Spark concatenates strings bytewise in linear time."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _align_spans_to_characters(data: Column) -> Column:
    """Shrink the row's `spans` to UTF-8 character boundaries, dropping any that become empty."""

    def snap_to_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * distance for distance in range(4)]
        continuation_flags = [
            F.substring(data, offset + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for offset in candidates
        ]
        return F.coalesce(
            *(
                F.when(~is_continuation, offset)
                for offset, is_continuation in zip(candidates, continuation_flags)
            ),
            position,
        )

    def align_span(span: Column) -> Column:
        return F.struct(
            snap_to_boundary(span["start"], 1).alias("start"),
            snap_to_boundary(span["end"], -1).alias("end"),
        )

    return F.filter(
        F.transform("spans", align_span), lambda span: span["start"] < span["end"]
    )
