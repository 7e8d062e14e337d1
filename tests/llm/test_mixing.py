from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.runs import without_broadcasts
from tests.support import collect_multiset, sample_dir
from tillhouse.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
    source_mix,
)


def group_by_source(plan_df) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_systematic_sampling(rows_by_source: dict) -> None:
    for rows in rows_by_source.values():
        target, size, nonempty_rows = (
            rows[0].target,
            sum(row.size for row in rows),
            [row for row in rows if row.size],
        )
        rate = target / max(size, 1)
        assert {row.source_size for row in rows} == {size}
        assert (
            {row.copies for row in nonempty_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(sum(row.copies for row in rows) - rate * len(nonempty_rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 120, "b": 2000, "c": 0, "é": 400, None: 470}
    rows = [
        (n, "w " * 10, source)
        for n, source in enumerate(s for s in sizes for _ in range(sizes[s] // 10))
    ]
    rows_by_source = group_by_source(
        plan_mix(
            create_documents_df(spark, [*rows, (-1, None, "c")]),
            round_robin_weights(5, 2, 1),
        )
    )
    # With weights 5, 2, 1, 5, 2, 1, sources B, a and c hit their caps immediately, and é only after
    # their excess is redistributed. The remaining budget is split evenly between b and the null source.
    expected_targets = {"B": 30, "a": 360, "b": 705, "c": 0, "é": 1200, None: 705}
    assert {
        source: rows[0].target for source, rows in rows_by_source.items()
    } == pytest.approx(expected_targets)
    assert_systematic_sampling(rows_by_source)


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (n, "w " * int(rng.paretovariate(1.2) * 5), rng.choice("aaabc"))
        for n in range(900)
    ]
    plans = [
        plan_mix(create_documents_df(spark, rows, n), round_robin_weights(1), seed=s)
        for n, s in ((1, 0), (7, 0), (1, 1))
    ]
    assert (
        collect_multiset(plans[0])
        == collect_multiset(plans[1])
        != collect_multiset(plans[2])
    )
    assert_systematic_sampling(group_by_source(plans[2]))


def test_emits_planned_number_of_copies_and_preserves_columns(spark):
    rows = [
        *((*row, None) for row in edge_case_rows()),
        (1, "w " * 500_000, "books"),
        (2, "not wanted", "spam"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    mixed_df = mix_sources(
        docs_df, named_weights({None: 1, "books": 1}), budget=9, max_epochs=2
    )
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    expected = [
        (doc_id, copy_no)
        for doc_id in (None, 9006, 9006, -9008, 1)
        for copy_no in (1, 2)
    ]
    assert collect_multiset(mixed_df.select("doc_id", "copy_no")) == Counter(
        [*expected, *((9005, copy_no) for copy_no in (1, 2, 3, 4))]
    )


def test_heavily_duplicated_row_does_not_skew_plan_or_output_partitions(spark):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(0, 30_000, 1, 4).selectExpr(
        "least(id, 10) AS doc_id", "'a b' AS text", "'web' AS source"
    )
    rows_per_file = collect_multiset(
        plan_mix(docs_df, round_robin_weights(1)).select(F.input_file_name())
    )
    assert max(rows_per_file.values()) < rows_per_file.total() * 0.7

    mixed_rows = (
        mix_sources(docs_df, round_robin_weights(1), budget=2)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.copy_no for row in mixed_rows if row.doc_id == 10) == list(
        range(1, 59_981)
    )
    assert (
        len(mixed_rows) == 60_000
        and max(Counter(row.task for row in mixed_rows).values()) < 20_000
    )


def test_input_without_words_or_rows_produces_empty_mix(spark):
    assert collect_multiset(
        plan_mix(
            create_documents_df(spark, [(1, None)]), round_robin_weights(1)
        ).select("target", "taken")
    ) == {(0, 0): 1}
    assert mix_sources(create_documents_df(spark, []), round_robin_weights(1)).isEmpty()


def test_source_targets_sum_to_sample_corpus_size(spark):
    rows_by_source = group_by_source(source_mix(spark, sample_dir("sf0.01")))
    assert sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    assert_systematic_sampling(rows_by_source)
