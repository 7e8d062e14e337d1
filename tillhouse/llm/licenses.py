"""License detection by k-gram matching and diagonal voting.

Each word k-gram in the corpus is hashed and joined to an inverted index of the templates. A match votes for a
diagonal: its position in the document minus its offset in the template. A verbatim copy puts all its votes on one
diagonal, while inserted or deleted words shift later votes to a nearby one. Nearby diagonals are therefore merged,
and the span they cover is verified by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import KEY, read_table, workspace
from tillhouse.llm.expressions import (
    concat_sorted_distinct,
    array_or_empty,
    tokenize_words,
    explode_word_positions,
)
from tillhouse.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from tillhouse.sources.scratch import materialize

# The template index is broadcast, so its size is capped. This limit fits the full text of several hundred licenses.
MAX_TEMPLATE_CHARACTERS = 5_000_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    kgram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return doc_id, n_words and `matches` (sorted by position) for each row, without shuffling any text.

    Each match has zero-based `start` and exclusive `end` indices into the `tokenize_words` output, the `template`
    index, its `label`, and `coverage`, the fraction of template words matched in order. Diagonals are merged up to
    `max_drift` words apart, capped at the number of template words allowed to be missing. A template that requires
    full coverage therefore only matches verbatim, once per occurrence, including overlapping ones.

    Null and empty texts have no words and no matches. Null ids and duplicate rows are preserved, and other columns
    are ignored. Raises ValueError if a template has fewer than `kgram_size` words, since it could never match.
    """
    with workspace(documents.sparkSession) as scratch:
        index = _build_template_index(
            documents.sparkSession, templates, kgram_size, max_drift
        )
        kgram = _kgram(F.col("position"), kgram_size)
        is_match = F.col("places").isNotNull()
        postings = scratch.save(
            explode_word_positions(documents)
            .join(F.broadcast(index), F.xxhash64(*kgram) == F.col("gram_hash"), "left")
            .filter(is_match | (F.col("position") == 0))
            .select(
                *KEY,
                "doc_id",
                "n_words",
                "position",
                "places",
                F.when(is_match, F.array(*kgram)).alias("seen"),
            )
        )
        spans = _verify_spans(
            _merge_diagonals(_count_diagonal_votes(postings)), kgram_size
        )
        doc_matches = spans.groupBy(KEY).agg(
            F.sort_array(F.collect_list("match")).alias("matches")
        )
        scanned = postings.filter("position = 0").join(doc_matches, KEY, "left")
        return materialize(
            scanned.select(
                "doc_id", "n_words", array_or_empty("matches").alias("matches")
            )
        )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and locate matches of the three base phrases."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        concat_sorted_distinct(base_matches["label"]).alias("base_labels"),
        concat_sorted_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def _kgram(start: Column, kgram_size: int) -> list[Column]:
    return [F.get("words", start + i) for i in range(kgram_size)]


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], kgram_size: int, max_drift: int
) -> DataFrame:
    """Build an inverted index with one row per k-gram hash, listing its template occurrences in `places`."""
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_CHARACTERS} characters"
        )
    table = pa.Table.from_pylist(
        [{"number": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    tokenized = spark.createDataFrame(table).withColumn(
        "words", tokenize_words(F.col("text"))
    )
    if too_short := tokenized.filter(F.size("words") < kgram_size).first():
        raise ValueError(
            f"the template {too_short.text!r} has fewer than {kgram_size} words"
        )

    drift = F.least(
        F.floor(F.size("words") * (1 - F.col("min_coverage"))), F.lit(max_drift)
    )
    template = F.struct(
        "number",
        "label",
        "min_coverage",
        F.size("words").alias("size"),
        drift.alias("drift"),
    )
    kgram = _kgram(F.col("offset"), kgram_size)
    occurrence = F.struct(
        template.alias("template"), "offset", F.array(*kgram).alias("wanted")
    )
    kgrams = tokenized.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("words") - kgram_size))
    )
    return kgrams.groupBy(F.xxhash64(*kgram).alias("gram_hash")).agg(
        F.collect_list(occurrence).alias("places")
    )


def _count_diagonal_votes(postings: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal. Votes per diagonal are bounded by the template's word count."""
    matches = postings.select(*KEY, "position", "seen", F.inline("places"))
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    vote = F.struct(
        "position", "offset", (F.col("seen") == F.col("wanted")).alias("same_words")
    )
    return matches.groupBy(*KEY, "template", diagonal).agg(
        F.collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, sorting each band's votes by document position."""
    window = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "template.drift"
    )
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return banded.groupBy(*KEY, "template", "band").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    )


def _verify_spans(bands: DataFrame, kgram_size: int) -> DataFrame:
    """Chain the votes that match word for word and advance in both texts, keeping chains that meet `min_coverage`."""

    def make_chain(
        start: Column, position: Column, offset: Column, covered: Column
    ) -> Column:
        fields = {
            "start": start,
            "position": position,
            "offset": offset,
            "covered": covered,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def extend_chain(acc: Column, vote: Column) -> Column:
        n_new_words = F.least(
            vote["position"] - acc["position"],
            vote["offset"] - acc["offset"],
            F.lit(kgram_size),
        )
        start = F.coalesce(acc["start"], vote["position"])
        extended = make_chain(
            start, vote["position"], vote["offset"], acc["covered"] + n_new_words
        )
        return F.when(vote["same_words"] & (n_new_words > 0), extended).otherwise(acc)

    empty_chain = make_chain(
        F.lit(None).cast("int"), F.lit(-kgram_size), F.lit(-kgram_size), F.lit(0)
    )
    coverage = F.col("chain.covered") / F.col("template.size")
    match = F.struct(
        F.col("chain.start").alias("start"),
        (F.col("chain.position") + kgram_size).alias("end"),
        F.col("template.number").alias("template"),
        F.col("template.label").alias("label"),
        coverage.alias("coverage"),
    )
    chained = bands.withColumn("chain", F.aggregate("votes", empty_chain, extend_chain))
    return chained.filter(coverage >= F.col("template.min_coverage")).select(
        *KEY, match.alias("match")
    )
