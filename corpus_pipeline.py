"""Build a training mix from a raw corpus: quality filtering, two deduplication passes, decontamination and mixing.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables,
and processes the full output of the previous stage. Any column may be null and rows may be duplicated; each stage
documents how it handles them. Texts are not truncated, extra columns pass through, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, workspace
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.mixing import mix_sources, round_robin_weights
from tillhouse.llm.quality import fit_on_training_folds, filter_by_quality_score
from tillhouse.llm.repeated_passages import deduplicate_passages
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import materialize

# A repeated passage is removed if it reaches either threshold, in bytes or in words.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on the labelled documents. Null text is scored as empty."""
    return filter_by_quality_score(docs, fit_on_training_folds(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each repeated passage, drop rows this leaves blank, and update `n_chars`."""
    return deduplicate_passages(docs, PASSAGE_BYTES, PASSAGE_WORDS).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with round-robin source weights 5, 2 and 1, numbering copies in `copy_no`. Drop texts with no words."""
    return mix_sources(docs, round_robin_weights(5, 2, 1))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
