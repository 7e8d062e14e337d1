"""Benchmark decontamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each window of a benchmark item is a set of shingles. A document span that meets the containment threshold must
contain one of the window's rarest shingles (its prefix). Only prefixes are joined to the corpus, which avoids
generating candidates for common phrases. Candidates that pass the length and position filters are then verified
word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import KEY, pack_rows, read_table, text_or_empty, workspace
from tillhouse.llm.expressions import (
    let,
    concat_sorted_distinct,
    array_or_empty,
    tokenize_words,
    explode_word_positions,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import ScratchDir, materialize


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a
    document span of equal length if at least a `containment` fraction of its shingles appear at the same offsets.
    `sieve_cells` caps the row count of the broadcast Bloom filter. It only affects performance, and works well
    for benchmarks of up to about four words per cell.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0
    sieve_cells: int = 1 << 20

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit in a window, and containment must be above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the matched `spans` and the sorted matching `item_ids` for each input row.

    Text is tokenized with `tokenize_words`. A hit is a word inside a window match, and a span is a maximal run of
    hits (0-based, end-exclusive). The corpus is scanned once and the text column is never shuffled.

    Null and empty texts have no words in either input. Items with a null id produce hits but are not listed, and
    duplicate items are listed once. Null document ids and duplicate rows are preserved; other columns are ignored.
    """
    with workspace(documents.sparkSession) as scratch:
        windows, postings, matches = _match_benchmark_windows(
            documents, benchmark, config, scratch
        )
        positions = F.sequence("start", F.col("start") + F.size("window") - 1)
        window_hits = scratch.save(
            matches.groupBy(*KEY, "window").agg(
                _union_positions(positions).alias("hit")
            )
        )
        doc_hits = window_hits.groupBy(KEY).agg(
            F.sort_array(_union_positions(F.col("hit"))).alias("hit")
        )
        items_by_doc = lookup_join(
            window_hits.drop("hit"), windows, "window", "inner"
        ).groupBy(KEY)
        contamination = doc_hits.join(
            items_by_doc.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
            KEY,
        )
        return materialize(
            postings.filter("opens_document")
            .join(contamination, KEY, "left")
            .select(
                "doc_id",
                "n_words",
                F.size(array_or_empty("hit")).cast("long").alias("n_hit"),
                array_or_empty(_runs(F.col("hit"))).alias("spans"),
                array_or_empty("item_ids").alias("item_ids"),
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows with any `find_contamination` hit, preserving all columns. Null and empty texts are kept."""
    with workspace(documents.sparkSession) as scratch:
        *_, matches = _match_benchmark_windows(documents, benchmark, config, scratch)
        contaminated_keys = materialize(matches.select(KEY).distinct())
    return (
        pack_rows(documents).join(contaminated_keys, KEY, "left_anti").select("row.*")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-word benchmark window, and hash the matching item ids."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            concat_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _match_benchmark_windows(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark windows, the corpus postings and the verified matches (`KEY`, window, start)."""
    width = F.least(F.size("window"), F.lit(config.shingle_words))
    windows, metrics = scratch.save_measured(
        _benchmark_windows(benchmark, config.window_words), widths=F.collect_set(width)
    )
    n_shingles = F.size("window") - F.col("width") + 1
    shingles = (
        windows.select("window", width.alias("width"))
        .distinct()
        .withColumn("needed", F.ceil(n_shingles * config.containment - 1e-9))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), n_shingles - 1)))
        .withColumn("shingle", _shingle_hash(F.col("window"), F.col("offset"), config))
    )
    widths = sorted(metrics["widths"]) or [config.shingle_words]
    postings = scratch.save(_build_postings(documents, shingles, widths, config))
    filtered_postings = postings.filter(F.col("shingle").isNotNull())

    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    prefixes = (
        shingles.join(filtered_postings.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(
            (F.col("rank") <= n_shingles - F.col("needed") + 1)
            & F.col("count").isNotNull()
        )
        .select("shingle", "window", "width", "needed", "offset")
    )
    candidates = (
        lookup_join(filtered_postings, scratch.save(prefixes), "shingle", "inner")
        .filter(F.col("n_words") >= F.size("window"))
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(F.col("start").between(0, F.col("n_words") - F.size("window")))
    )
    return (
        windows,
        postings,
        candidates.filter(_count_aligned_shingles() >= F.col("needed")).select(
            *KEY, "window", "start"
        ),
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", tokenize_words(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.withColumn("first", F.explode(window_starts))
    return exploded.select(
        "item_id", F.slice("words", F.col("first"), window_words).alias("window")
    )


def _shingle_hash(words: Column, start: Column, config: MatchConfig) -> Column:
    """Hash the shingle beginning at `start`, taking its word count from the row's `width` column."""
    offsets = range(config.shingle_words)
    return F.xxhash64(
        *(
            F.when(F.col("width") > offset, F.get(words, start + offset))
            for offset in offsets
        )
    )


def _build_postings(
    documents: DataFrame, shingles: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Return corpus shingles that pass the benchmark Bloom filter, with enough context to verify any enclosing window.

    One row per document, flagged `opens_document`, is always kept; its shingle may be null.
    """
    cell = F.pmod(F.shiftright("shingle", 24), F.lit(config.sieve_cells))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = shingles.groupBy(cell.alias("cell")).agg(
        F.bit_or(mask).alias("bits")
    )
    is_candidate = (F.col("bits").bitwiseAND(mask) == mask) & (
        F.col("position") + F.col("width") <= F.col("n_words")
    )
    is_doc_start = (F.col("position") == 0) & (F.col("width") == widths[0])
    max_offset = config.window_words - config.shingle_words
    context_start = F.greatest(F.col("position") - max_offset, F.lit(0))
    return (
        explode_word_positions(documents)
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("shingle", _shingle_hash(F.col("words"), F.col("position"), config))
        .join(F.broadcast(bloom_filter), cell == F.col("cell"), "left")
        .filter(is_candidate | is_doc_start)
        .select(
            *KEY,
            "doc_id",
            "n_words",
            "position",
            is_doc_start.alias("opens_document"),
            F.when(is_candidate, F.col("shingle")).alias("shingle"),
            context_start.alias("context_start"),
            F.when(
                is_candidate,
                F.slice("words", context_start + 1, max_offset + config.window_words),
            ).alias("context"),
        )
    )


def _count_aligned_shingles() -> Column:
    """Count a candidate window's shingles that match the document at the same offsets, comparing words, not hashes."""
    context_offset = F.col("start") - F.col("context_start")
    word_matches = F.transform(
        "window",
        lambda word, offset: word.eqNullSafe(F.get("context", context_offset + offset)),
    )
    starts = F.sequence(F.lit(1), F.size("window") - F.col("width") + 1)
    aligned = let(
        word_matches,
        lambda mask: F.filter(
            starts, lambda i: F.array_min(F.slice(mask, i, F.col("width")))
        ),
    )
    return F.size(aligned)


def _union_positions(positions: Column) -> Column:
    """Aggregate a document's word position arrays into one array of distinct positions."""
    return F.array_distinct(F.flatten(F.collect_set(positions)))


def _runs(positions: Column) -> Column:
    starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
