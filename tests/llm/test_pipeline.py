from __future__ import annotations

from collections import Counter
from string import ascii_letters

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, sample_dir
from tillhouse.llm.corpus import read_table
from tillhouse.sources.scratch import materialize


def stage_outputs(spark, docs_df) -> list[list]:
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, sample_dir("sf0.01")))
        assert result_df.drop("copy_no").dtypes == docs_df.dtypes
        outputs.append(result_df.collect())
        docs_df = result_df
    return outputs


def test_each_stage_removes_only_its_injected_defects(spark):
    docs_df, labels_df, benchmark_df = (
        read_table(spark, sample_dir("sf0.01"), n)
        for n in ("documents", "labels", "benchmark")
    )
    high_quality_df = docs_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "lang = 'en' AND n_chars > 3000"
    )
    texts = list(
        {
            row.text[:60]: row.text
            for row in high_quality_df.orderBy("doc_id").collect()
        }.values()
    )
    # Reversing the word order preserves a text's style but eliminates passages shared with other documents.
    a, b, c, d = (" ".join(reversed(text.split(" "))) for text in texts[:4])
    benchmark_text = benchmark_df.orderBy("item_id").first().text
    rows = [
        (1, a),
        (2, b.upper()),
        (3, a),
        (4, f"{b}#{a[:900]}"),
        (5, f"{c} {benchmark_text}"),
        (6, d),
    ]
    outputs = stage_outputs(spark, create_documents_df(spark, rows))
    ids_per_stage = [sorted(row.doc_id for row in output) for output in outputs]
    assert ids_per_stage == [
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 4, 6],
        [1, 4, 6],
    ]
    assert {(row.text, row.n_chars) for row in outputs[-1]} == {
        (text, len(text)) for text in (a, f"{b}#", d)
    }


def test_removes_repeated_passages_over_fifty_words_below_byte_threshold(spark):
    # Synthetic passages: 51 words in 101 bytes, 60 words in 179 bytes, and one above the byte threshold.
    short = " ".join(ascii_letters[:51])
    medium = " ".join(map(str, range(10, 70)))
    long = generate_text(1, 60)
    unchanged = [
        (1, f"{short}|{long}"),
        (3, f"[{short[:-2]}]"),
        (4, short[:50]),
        (5, short[50:]),
        (9, None),
    ]
    unchanged += [unchanged[0]]
    rows = [
        *unchanged,
        (2, f"é ({short})"),
        (6, f"<{medium}>{medium}!"),
        (7, short),
        (8, f"{long}#{short}?"),
    ]
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, create_documents_df(spark, rows), sample_dir("sf0.001")
    )
    assert collect_multiset(result_df.select("doc_id", "text")) == Counter(
        [*unchanged, (2, "é ()"), (6, f"<{medium}>!"), (8, "#?")]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    rows = [
        *((*row, None) for row in edge_case_rows()),
        (1, generate_text(1, 100_000), "books"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = stage(spark, docs_df, sample_dir("sf0.001")).drop("copy_no")
    assert result_df.dtypes == docs_df.dtypes
    assert set(result_df.drop("n_chars").collect()) <= set(
        docs_df.drop("n_chars").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert stage_outputs(spark, create_documents_df(spark, [])) == [[]] * 5


def test_end_to_end_run_produces_mix_of_deduplicated_documents(spark):
    mixed_rows = corpus_pipeline.run(spark, sample_dir("sf0.001")).collect()
    texts = [row.text for row in mixed_rows if row.copy_no == 1]
    assert len(set(texts)) == len(texts) > 50 and {
        row.copy_no for row in mixed_rows
    } == {1, 2, 3}
