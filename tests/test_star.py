from dataclasses import replace

import pytest

from tests.runs import parametrize_jobs
from tests.support import assert_same_rows, product, query, collect_tuples
from tillhouse.schemas import CUSTOMER
from tillhouse.star.growth import FEED_QUARANTINE, append_feed_to_fact


@parametrize_jobs("append_feed_to_fact")
def test_appended_facts_get_higher_surrogate_keys_than_booked_facts(outcome):
    origins = [row.origin for row in sorted(outcome.rows, key=lambda row: row.sales_sk)]
    assert origins == sorted(origins) and set(origins) == {"booked", "feed"}


@parametrize_jobs("append_feed_to_fact", on=["odd"])
def test_append_feed_to_fact_is_idempotent(outcome):
    warehouse = outcome.warehouse
    rerun_df = append_feed_to_fact(
        warehouse.spark, outcome.data_dir, warehouse.root.path
    )
    assert_same_rows(rerun_df.collect(), outcome.rows)
    ((arrival_count,),) = query(
        outcome.data_dir, "SELECT count(DISTINCT arrival_no) FROM transaction_feed"
    )
    assert warehouse[FEED_QUARANTINE].read().count() == arrival_count - sum(
        row.origin == "feed" for row in outcome.rows
    )
