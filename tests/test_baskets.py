"""Compare basket analyses with brute force, including baskets too large to collect into an array or expand into pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.runs import parametrize_jobs
from tests.support import assert_same_rows, create_df, query, collect_tuples
from tillhouse.specs import spec_sql


def baskets_by_product(data_dir):
    baskets = defaultdict(set)
    for order_id, item in query(data_dir, spec_sql("basket_items")):
        baskets[item].add(order_id)
    return baskets


def create_basket_lines_df(spark, baskets):
    rows = [
        (basket_id, line_no, item)
        for basket_id, items in enumerate(baskets)
        for line_no, item in enumerate(items, 1)
    ]
    return create_df(spark, rows, "basket BIGINT, line_no INT, item BIGINT")


def count_pairs(baskets):
    return Counter(
        pair
        for items in baskets
        for pair in combinations(sorted(items), 2)
        if pair[0] != pair[1]
    )


@parametrize_jobs("frequent_product_sets")
def test_frequent_itemsets_match_brute_force(outcome):
    baskets = baskets_by_product(outcome.data_dir)
    min_support_count = max(10, len(set().union(*baskets.values())) / 10_000)

    def extend_itemset(itemset, basket_ids, candidates):
        frequent_items = [
            item
            for item in candidates
            if len(basket_ids & baskets[item]) >= min_support_count
        ]
        for position, item in enumerate(frequent_items, 1):
            yield (*itemset, item), len(itemset) + 1, len(basket_ids & baskets[item])
            yield from extend_itemset(
                (*itemset, item), basket_ids & baskets[item], frequent_items[position:]
            )

    expected = [
        row
        for row in extend_itemset((), set().union(*baskets.values()), sorted(baskets))
        if row[1] > 1
    ]
    assert_same_rows(
        [(tuple(ids), size, count) for ids, size, count in outcome.rows], expected
    )
    assert max(row.set_size for row in outcome.rows) > 2
