from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.runs import without_broadcasts
from tests.support import collect_multiset, create_df, physical_plan
from tillhouse.llm.fingerprints import (
    compare_snapshots,
    compare_versions,
    fingerprint_documents,
)

VERSIONS_SCHEMA = "doc_id long, text string, revised string"


def root(text: str | None) -> str:
    def hash_node(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += hash_node("paragraph", paragraph)
        if not paragraph or sections[-1][-64] in "0123":
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", leaves) for leaves in sections if leaves),
    )


def reference_diff(old: str | None, new: str | None) -> tuple:
    old, new = (old or "").split("\n"), (new or "").split("\n")
    only_old = set(old) - set(new)
    only_new = set(new) - set(old)
    changed_chars = sum(
        len(line) + 1 for line in old + new if line in only_old or line in only_new
    )
    similarity = pytest.approx(
        1 - changed_chars / sum(len(line) + 1 for line in old + new)
    )
    removed, added = (
        [n for n, line in enumerate(a) if line in b]
        for a, b in ((old, only_old), (new, only_new))
    )
    return old == new, similarity, removed, added, root("\n".join(new))


def test_merkle_roots_match_reference_and_are_unique_per_text(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(
            ["a\nb", "a\n\nb", "b\na", "a\nb\n", "ab", "\n", generate_text(1, 2000)]
        ),
    ]
    actual = collect_multiset(
        fingerprint_documents(
            with_conflicting_columns(create_documents_df(spark, rows))
        ).drop("tree")
    )
    assert actual == Counter((doc_id, root(text)) for doc_id, text in rows)
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {text or "" for _, text in rows}
    )


def test_merkle_tree_diff_locates_edits(spark):
    rng = random.Random(1)
    lines = ["", *generate_text(1, 400).split("\n")]
    rows = [
        (n, *("\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in "ab"))
        for n in range(60)
    ]
    long_text = [f"line {n}" for n in range(60_000)]
    rows += [
        (60, None, ""),
        (61, "a\nb", "b\na"),
        (62, "\n".join(long_text), "\n".join(["new", *long_text[::2]])),
    ]
    diffs = compare_versions(
        with_conflicting_columns(create_df(spark, rows, VERSIONS_SCHEMA)), "revised"
    ).collect()
    assert {row.row.doc_id: tuple(row.revised) for row in diffs} == {
        n: reference_diff(a, b) for n, a, b in rows
    }


def test_insertion_changes_only_affected_section_hashes(spark):
    lines = [f"line {n}" for n in range(200)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines[:3], "inserted", *lines[3:]]))]
    old_hashes, new_hashes = (
        {s.hash for s in row.tree.sections}
        for row in fingerprint_documents(create_documents_df(spark, rows)).collect()
    )
    assert len(old_hashes) > 20 and len(old_hashes ^ new_hashes) <= 3


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()
    plan = physical_plan(
        compare_versions(
            spark.range(9).selectExpr("string(id) text", "'x' revised"), "revised"
        )
    )
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("broadcasts", [True, False])
def test_snapshots_are_joined_on_id_and_compared_by_merkle_tree(spark, broadcasts):
    session = spark if broadcasts else without_broadcasts(spark)
    long_text = generate_text(1, 100_000)
    edits = [
        (1, "a\nb\nc", "a\nB\nc\nd"),
        (2, None, "x"),
        (3, long_text, f"new\n{long_text}"),
        (9005, "p", "q"),
    ]
    removed = [(4, "gone"), (None, "lost"), (6, "one"), (6, "two")]
    added = [(5, ""), (None, "found"), (6, "three")]
    old_df = create_documents_df(
        session, [*edge_case_rows(), *removed, *[(n, text) for n, text, _ in edits] * 2]
    )
    new_df = create_documents_df(
        session, [*edge_case_rows(), *added, *((n, text) for n, _, text in edits)]
    )
    diff_df = compare_snapshots(with_conflicting_columns(old_df), new_df)

    expected = {
        (n, "unchanged", root(text), root(text)) for n, text in edge_case_rows()
    }
    expected |= {(n, "removed", root(text), None) for n, text in removed}
    expected |= {(n, "added", None, root(text)) for n, text in added}
    expected |= {(n, "edited", root(a), root(b)) for n, a, b in edits}
    assert collect_multiset(
        diff_df.select("doc_id", "change", "old_fingerprint", "new_fingerprint")
    ) == Counter(expected)
    diffs_by_id = {
        row.doc_id: (row.likeness, row.removed, row.added)
        for row in diff_df.dropna().collect()
    }
    assert diffs_by_id == {n: reference_diff(a, b)[1:4] for n, a, b in edits}


def test_all_rows_are_marked_added_when_old_snapshot_is_empty(spark):
    diff_df = compare_snapshots(
        create_documents_df(spark, []),
        create_documents_df(spark, [(1, "a"), (2, None)]),
    )
    assert collect_multiset(diff_df.select("doc_id", "change")) == {
        (1, "added"): 1,
        (2, "added"): 1,
    }
