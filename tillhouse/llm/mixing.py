"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is `target / source size`. The cumulative sum of these counts within a source
is shifted by a single random offset, and a document is emitted once for each integer that falls in its interval.
Documents are sorted by size, so a source deviates from its target by less than the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    KEY,
    key_columns,
    pack_rows,
    read_table,
    join_unique_and_duplicate_keys,
    text_or_empty,
    workspace,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import RangePartitionedRows
from tillhouse.operators.sizing import shuffle_partitions
from tillhouse.sources.scratch import ScratchDir, materialize

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Sum expected counts as decimals so that adjacent rows agree exactly on their shared interval boundary.
_DECIMAL_TYPE = "decimal(24,15)"
# Copies of a duplicate row are emitted in runs of this size, which are distributed across tasks.
_COPIES_PER_RUN = 1024


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The `None` key applies to documents with a null source."""
    weight_map = F.create_map(
        *(
            F.lit(x)
            for name, w in weights.items()
            if name is not None
            for x in (name, float(w))
        )
    )
    return lambda source, index: F.when(
        source.isNull(), weights.get(None, default_weight)
    ).otherwise(
        F.coalesce(
            F.try_element_at(weight_map.cast("map<string,double>"), source),
            F.lit(default_weight),
        )
    )


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign the given weights to the sorted sources in round-robin order."""
    return lambda source, index: F.lit([float(weight) for weight in weights])[
        (index % len(weights)).cast("int")
    ]


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan for each row: `KEY`, doc_id, source, size, source_size, target, copies and taken.

    Size is the number of words delimited by ASCII whitespace. A total of `budget` times the corpus word count is
    allocated to sources by weight. Each target is capped at `max_epochs` times the source size, and any excess
    is redistributed.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled, nor are sources
    with a non-positive weight. Size ties are broken by id, nulls last, and duplicate rows count individually.
    Other columns are ignored. The plan is deterministic for a given `seed`, regardless of partitioning.
    """
    source = F.col("source").cast("string")
    doc_sizes = documents.select(
        *key_columns(source),
        "doc_id",
        source.alias("source"),
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("source_order"),
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
    )
    with workspace(documents.sparkSession) as scratch:
        # Use row_no as a tiebreaker so that duplicate rows can be split across range partitions.
        doc_sizes = scratch.save(
            doc_sizes.withColumn("row_no", F.monotonically_increasing_id())
        )
        targets = _compute_source_targets(
            doc_sizes, weight_fn, budget, max_epochs, scratch
        )
        sort_keys = [F.desc("size"), *KEY, "row_no"]
        ordered_rows = RangePartitionedRows(
            lookup_join(doc_sizes, targets, "source_order"),
            ["source_order"],
            sort_keys,
            scratch,
        )

        sampling_rate = F.least(
            F.col("target") / F.col("source_size"), F.lit(max_epochs)
        )
        expected_copies = (
            F.when(F.col("size") > 0, sampling_rate).otherwise(0).cast(_DECIMAL_TYPE)
        )
        offset = (
            F.pmod(F.xxhash64("source_order", F.lit(seed)), F.lit(10**9)) / 10**9
        ).cast(_DECIMAL_TYPE)
        interval_end = F.col("expected_so_far") + offset
        copies = (F.floor(interval_end) - F.floor(interval_end - expected_copies)).cast(
            "long"
        )
        plan = ordered_rows.with_running_sums(expected_so_far=expected_copies).select(
            *KEY,
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
        )
        return materialize(plan.withColumn("taken", F.col("copies") * F.col("size")))


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample rows according to `plan_mix`, preserving all columns and adding a one-based `copy_no`.

    An existing `copy_no` column is overwritten. Rows with the same id, text and source share one numbering sequence.
    """
    plan = plan_mix(documents, weight_fn, budget, max_epochs, seed)
    copy_counts = (
        plan.groupBy(KEY)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("n_rows"))
        .filter("copies > 0")
    )
    packed_rows = pack_rows(documents.drop("copy_no"), F.col("source").cast("string"))
    unique_rows, duplicate_rows = join_unique_and_duplicate_keys(
        packed_rows, materialize(copy_counts)
    )
    run_start = F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_RUN)))
    duplicate_runs = duplicate_rows.withColumn("first", run_start).repartition(
        shuffle_partitions(packed_rows.sparkSession), *KEY, "first"
    )
    runs = unique_rows.withColumn("first", run_start).unionByName(duplicate_runs)
    run_end = F.least("copies", F.col("first") + _COPIES_PER_RUN - 1)
    return runs.select(
        "row.*", F.explode(F.sequence("first", run_end)).alias("copy_no")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the same size as the corpus, with round-robin source weights of 5, 2 and 1."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(5, 2, 1)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_epochs: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Compute each source's size and target. Sources are not collected, as there may be one per website."""
    sources = doc_sizes.groupBy("source_order", "source").agg(
        F.sum("size").alias("source_size")
    )
    ordered_sources = RangePartitionedRows(
        sources.withColumn("all", F.lit(0)), ["all"], ["source_order"], scratch
    )
    weight = F.greatest(
        weight_fn(F.col("source"), F.col("number") - 1).cast("double"), F.lit(0.0)
    )
    sources = scratch.save(
        ordered_sources.with_running_sums(number=F.lit(1)).withColumn("weight", weight)
    )

    max_target = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_target
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(
                F.col("weight") * words_per_weight, max_target.cast("double")
            )
            return sources.select("source_order", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight
