from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, sample_dir
from tillhouse.llm.corpus import read_table
from tillhouse.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tillhouse.llm.licenses import license_findings, scan_licenses

MIT_NOTICE = next(template.text for template in NOTICES if template.label == "mit")


def find_base_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = tokenize_words(text)
    phrases = [(tokenize_words(phrase.text), phrase.label) for phrase in BASE_PHRASES]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def test_finds_all_exact_phrase_matches(spark):
    rows = [
        (1, "CC BY-NC cc by nc, under the MIT license under the mit"),
        (2, "under the MIT the MIT license; Apache License version 20"),
        (3, generate_text(3, 150_000) + "Apache License, Version 2.0"),
        (4, "cc by nc " * 20_000),
        (None, "cc_by_nc"),
        (None, "cc_by_nc"),
        *edge_case_rows(),
    ]
    results = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows)), BASE_PHRASES
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, *((m.start, m.label) for m in row.matches))
        for row in results
    )
    assert actual == Counter(
        (doc_id, len(tokenize_words(text)), *find_base_phrase_positions(text))
        for doc_id, text in rows
    )


def test_diagonal_merging_matches_edited_notice_but_not_scattered_fragments(spark):
    words = tokenize_words(MIT_NOTICE)
    fragments = [" ".join(words[start : start + 17]) for start in (0, 17, 34)]
    rows = [
        (
            1,
            f"{generate_text(1, 20)} {fragments[0]} and so on {fragments[1]} {' '.join(words[36:])} {generate_text(2, 20)}",
        ),
        (2, f" {generate_text(3, 30)} ".join(fragments)),
        (3, " ".join(reversed(fragments))),
        (4, f"{MIT_NOTICE} {MIT_NOTICE}"),
    ]
    results = scan_licenses(create_documents_df(spark, rows)).collect()
    actual = {
        row.doc_id: [(m.label, m.start, m.end, m.coverage) for m in row.matches]
        for row in results
    }
    n = len(words)
    assert actual == {
        1: [("mit", 20, 21 + n, (n - 2) / n)],
        2: [],
        3: [],
        4: [("mit", 0, n, 1), ("mit", n, 2 * n, 1)],
    }


def test_empty_input_returns_no_rows_and_short_template_raises(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(create_documents_df(spark, []), [Template("cc-by", "CC BY")])


def test_license_findings_match_brute_force_on_sample_corpus(spark):
    expected = Counter()
    for row in read_table(spark, sample_dir("sf0.01"), "documents").collect():
        matches = find_base_phrase_positions(row.text)
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected[
            row.doc_id,
            len(tokenize_words(row.text)),
            len(matches),
            *start_bounds,
            labels,
        ] += 1
    findings_df = license_findings(spark, sample_dir("sf0.01"))
    assert collect_multiset(findings_df.drop("labels", "score")) == expected
    for row in findings_df.filter("labels != '' OR n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            and 0.7 <= row.score <= 1
        )
