"""Tests that compare the generic operators with brute-force results on skewed inputs with one hot key."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.runs import without_broadcasts
from tests.support import collect_multiset, create_df, physical_plan, collect_tuples
from tillhouse.operators.components import connected_components
from tillhouse.operators.distinct import count_distinct_ids
from tillhouse.operators.lookup import filter_known_keys, lookup_join, flag_known_keys
from tillhouse.operators.numbering import RangePartitionedRows, number_rows
from tillhouse.operators.pruning import build_range_filter, merge_ranges
from tillhouse.sources.scratch import ScratchDir


@pytest.fixture(params=["broadcast", "shuffled"])
def session(request, spark):
    return spark if request.param == "broadcast" else without_broadcasts(spark)


def skewed_rows(spark, num_rows=30_000):
    """Build a DataFrame with 8 partitions where a third of the rows have key 7 and a tenth of the rest a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 1000 END AS key"
    return spark.range(0, num_rows, 1, 8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    session = without_broadcasts(spark)
    df = skewed_rows(session)
    lookup_df = session.range(600).selectExpr("id % 500 AS key", "id AS value")
    assert collect_multiset(lookup_join(df, lookup_df, "key", how)) == collect_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(
        skewed_rows(session), session.range(1000).toDF("key"), "key"
    )
    partition_counts = Counter(
        partition_id
        for key, partition_id in joined_df.select(
            "key", F.spark_partition_id()
        ).collect()
        if key == 7
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max(partition_counts.values()) <= partition_counts.total() / 2


def test_known_keys_are_flagged(session):
    df = create_df(session, [(1,), (1,), (2,), (None,)], "key BIGINT")
    flagged_df = flag_known_keys(
        df, create_df(session, [(1,), (3,)], "key BIGINT"), "key"
    )
    assert collect_multiset(flagged_df) == {
        (1, True): 2,
        (2, False): 1,
        (None, False): 1,
    }


def test_distinct_ids_are_counted_exactly(spark):
    rng = random.Random(2)
    ids = [*range(-130, 130), 2**63 - 1, -(2**63), 2**32, None]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(ids), rng.choice(ids)) for _ in range(900)
    ] + [(3, None, 63)]
    counts_df = count_distinct_ids(
        create_df(spark, rows, "g INT, a BIGINT, b BIGINT"), ["g"], all_a="a", all_b="b"
    )
    assert set(collect_tuples(counts_df)) == {
        (
            group,
            *(
                len({row[column] for row in rows if row[0] == group} - {None})
                for column in (1, 2)
            ),
        )
        for group in (1, 2, 3, None)
    }


def test_row_numbers_are_consecutive_and_do_not_depend_on_partitioning(spark):
    df = skewed_rows(spark, 120_000).fillna(0)
    numbered_rows = collect_tuples(number_rows(df, ["key", "id"], "number", after=40))
    assert sorted(number for _, _, number in numbered_rows) == list(range(41, 120_041))
    assert set(
        collect_tuples(
            number_rows(df.repartition(3), ["key", "id"], "number", after=40)
        )
    ) == set(numbered_rows)


def test_running_sums_carry_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (group, step, step % 7 - 3)
        for group, size in enumerate([5, 900, 1, 200])
        for step in range(size)
    ]
    with ScratchDir(session) as scratch:
        partitioned = RangePartitionedRows(
            create_df(session, rows, "g INT, step INT, value INT"),
            ["g"],
            ["step"],
            scratch,
        )
        assert len(partitioned.rows.inputFiles()) == 8
        actual = sorted(
            collect_tuples(partitioned.with_running_sums(total=F.col("value")))
        )
    expected = [
        total
        for group in range(4)
        for total in accumulate(row[2] for row in rows if row[0] == group)
    ]
    assert [row[-1] for row in actual] == expected


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1999)),
        (5000, 5000),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(1000, 2000), 1000)
        | {5000: 5000, -1: -1}
    )
    nodes_df = create_df(spark, [(node,) for node in expected], "node BIGINT")
    components_df = connected_components(
        nodes_df, "node", create_df(spark, edges, "a BIGINT, b BIGINT")
    )
    assert dict(collect_tuples(components_df.select("node", "group_id"))) == expected


@settings(deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.lists(st.tuples(st.integers(-300, 300), st.integers(0, 20))), st.integers(1, 5)
)
def test_merged_ranges_respect_limit_and_cover_all_inputs(spans, limit):
    ranges = [(low, low + length) for low, length in spans]
    merged = merge_ranges(ranges, limit)
    assert len(merged) <= limit
    assert all(
        any(start <= low and high <= end for start, end in merged)
        for low, high in ranges
    )


def test_range_filter_excludes_out_of_range_ids(spark):
    target_ids = [5, 9, 3_000_000_000, -(2**63)]
    range_filter = build_range_filter(
        create_df(spark, [(value,) for value in [*target_ids, None]], "id BIGINT"), "id"
    )
    history_df = create_df(
        spark,
        [(value,) for value in [*target_ids, 4, 1_000_000, 2**63 - 1]],
        "id BIGINT",
    )
    assert [row.id for row in history_df.filter(range_filter).collect()] == target_ids


def test_range_filter_retains_widely_scattered_ids(spark):
    scattered_df = spark.range(20_000).select(F.xxhash64("id").alias("id"))
    assert scattered_df.filter(build_range_filter(scattered_df, "id")).count() == 20_000


def test_row_numbers_and_salted_joins_are_stable_after_shuffle_output_loss(spark):
    session = without_broadcasts(spark)
    df = skewed_rows(session, 120_000)
    result_df = lookup_join(
        number_rows(df, ["id"], "number"),
        session.range(500).toDF("key"),
        "key",
        "inner",
        df,
    )
    first_run = collect_multiset(result_df)
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffle_ids = count_upstream_shuffles(result_df._jdf.queryExecution().toRdd())
    assert len(shuffle_ids) == 3
    for shuffle_id in shuffle_ids:
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    assert collect_multiset(result_df) == first_run


def count_upstream_shuffles(rdd):
    shuffle_ids = set()
    dependencies = rdd.dependencies()
    for dependency in map(dependencies.apply, range(dependencies.size())):
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            shuffle_ids.add(dependency.shuffleId())
        shuffle_ids |= count_upstream_shuffles(dependency.rdd())
    return shuffle_ids


@pytest.mark.parametrize(
    ("threshold", "sieve_cells"),
    [("10m", 1), ("-1", 1), ("1", 1), ("1", 6), ("1", 1 << 20)],
)
def test_filter_known_keys_matches_semi_join_for_any_prefilter_size(
    spark, tmp_path, threshold, sieve_cells
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [(f"row {key}", key) for key in [*range(-200, 200), 3, 3, 4, None, None]]
    keys = [*range(-300, 300, 3), 3, 6, 2**40]
    create_df(session, rows, "name string, id int").write.parquet(f"{tmp_path}/rows")
    create_df(session, [(key,) for key in [*keys, None]], "id long").write.parquet(
        f"{tmp_path}/keys"
    )
    matched_df = filter_known_keys(
        *(session.read.parquet(f"{tmp_path}/{name}") for name in ("rows", "keys")),
        "id",
        sieve_cells,
    )
    assert sorted(map(tuple, matched_df.collect())) == sorted(
        row for row in rows if row[1] in keys
    )
