from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    edge_case_rows,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, sample_dir
from tillhouse.llm.decontamination import (
    MatchConfig,
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "What is the airspeed of an unladen swallow flying north in May, in knots?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"Again: {QUESTION}"),
    (3, "Seven words make up this short item"),
    (4, "Éclair"),
    (5, "two words"),
    (6, None),
    (7, "?!"),
    (None, "an item without any id"),
    (8, "ha " * 12),
]
ROWS = [
    (1, f"{generate_text(1, 30)} {QUESTION.upper()} {generate_text(2, 30)} two, words"),
    (2, "is the airspeed of an unladen swallow flying north"),
    (3, "is the airspeed of an unladen swallow flying north in"),
    (4, "What is the airspeed of an unladen swallow flying south in May"),
    (5, "éclair ÉCLAIR seven words make up this short"),
    (6, "seven-words-make-up-this-short-item; an item without any id"),
    (7, "ha " * 30),
    (7, "ha " * 30),
    (None, "Two words."),
    *edge_case_rows(),
]


def brute_force_contamination(
    doc_id: int | None, text: str | None, config: MatchConfig
) -> tuple:
    words, matched_ids = tokenize_words(text), set()
    hit_mask = bytearray(len(words))
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in BENCHMARK_ITEMS
        if tokenize_words(item)
    ):
        window_size = min(len(item), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        for item_start in range(len(item) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                matches = [
                    words[doc_start + i :][:shingle_size]
                    == item[item_start + i :][:shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if sum(matches) >= math.ceil(config.containment * len(matches)):
                    hit_mask[doc_start : doc_start + window_size] = b"x" * window_size
                    matched_ids.add(item_id)
    spans = tuple(match.span() for match in re.finditer(b"x+", hit_mask))
    return (
        doc_id,
        len(words),
        hit_mask.count(b"x"),
        spans,
        tuple(sorted(matched_ids - {None})),
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(8, 2, 0.7, sieve_cells=1)]
)
def test_contamination_matches_brute_force(spark, matching):
    docs_df, benchmark_df = (
        with_conflicting_columns(df)
        for df in (
            create_documents_df(spark, ROWS),
            create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        )
    )
    assert collect_multiset(
        find_contamination(docs_df, benchmark_df, matching)
    ) == Counter(brute_force_contamination(*row, matching) for row in ROWS)


def test_drops_contaminated_rows_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df.select("doc_id", "text")) == Counter(
        [ROWS[1], ROWS[3], *edge_case_rows()]
    )


def test_long_texts_are_scanned_without_truncation(spark):
    rows = [(1, generate_text(1, 200_000) + QUESTION), (2, "ha " * 200_000)]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert collect_multiset(result_df.select("doc_id", "spans")) == Counter(
        [(1, ((200_000, 200_014),)), (2, ((0, 200_000),))]
    )


def test_empty_corpus_or_benchmark_has_no_hits(spark):
    assert find_contamination(
        create_documents_df(spark, []),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    ).isEmpty()
    assert collect_multiset(
        find_contamination(
            create_documents_df(spark, ROWS), create_df(spark, [], BENCHMARK_SCHEMA)
        ).select("n_hit")
    ) == {(0,): len(ROWS)}


def test_benchmark_overlap_matches_reference_sql_on_sample_corpus(spark):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(
        benchmark_overlap(spark, data_dir),
        "benchmark_overlap",
        data_dir,
        "documents",
        "benchmark",
    )
