"""Merkle tree document fingerprints, built using only Spark's built-in functions.

The leaves are a text's newline-delimited paragraphs, grouped into sections by content-defined chunking: a section
ends at a blank paragraph or at one whose hash is below a threshold (about one in four). Boundaries depend on content
rather than position, so an insertion leaves the other sections unchanged. Equal root hashes imply equal texts, and
a diff only needs to descend into the sections that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, text_or_empty, workspace
from tillhouse.llm.expressions import let, total
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialize

# A quarter of all hex digests sort before this value.
_SECTION_BOUNDARY_THRESHOLD = "4"
_BEFORE_ALL, _AFTER_ALL = -1, 2**31 - 1


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree: a struct of `root`, `size` and `sections`, each with a `hash` and `paragraphs`.

    Each paragraph has a `hash`, a zero-based `number` and a `size` (its length plus one for the terminator). Null is
    treated as an empty text, which has one empty paragraph. Runs in time linear in the text length.
    """

    def build_leaf(paragraph: Column, index: Column) -> Column:
        size = F.length(paragraph) + 1
        return F.struct(
            _digest("paragraph", paragraph).alias("hash"),
            index.alias("number"),
            size.alias("size"),
        )

    def build_tree(sections: Column) -> Column:
        size = total(F.flatten(sections["paragraphs"])["size"])
        return F.struct(
            _parent_hash("document", sections).alias("root"),
            size.alias("size"),
            sections.alias("sections"),
        )

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf)
    return let(let(leaves, _split_sections), build_tree)


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two tree columns, returning `equal`, `likeness` and the `removed` and `added` paragraph numbers.

    `likeness` is the fraction of the combined text size that lies in paragraphs common to both texts, so moving or
    repeating a paragraph only affects `equal`. Runs in O(n log n) for n paragraphs.
    """

    def summarize_edits(edits: Column) -> Column:
        changed_size = total(edits["removed"]["size"]) + total(edits["added"]["size"])
        return F.struct(
            (old["root"] == new["root"]).alias("equal"),
            (1 - changed_size / (old["size"] + new["size"])).alias("likeness"),
            edits["removed"]["number"].alias("removed"),
            edits["added"]["number"].alias("added"),
        )

    return let(
        F.struct(
            _unmatched_paragraphs(old, new).alias("removed"),
            _unmatched_paragraphs(new, old).alias("added"),
        ),
        summarize_edits,
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return doc_id, `fingerprint` (the root hash) and `tree` for each row, without a shuffle.

    Null text is treated as empty. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    trees = documents.select("doc_id", merkle_tree(text_or_empty()).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_versions(documents: DataFrame, *version_cols: str) -> DataFrame:
    """Compare each row's `text` with the versions in `version_cols`, without a shuffle.

    Returns the input as the struct `row`, the text's `fingerprint`, and a struct named after each version column
    with that version's `fingerprint` and the `compare_trees` fields. Null text is treated as empty, and rows are
    processed independently.
    """
    trees = F.struct(
        *(
            merkle_tree(text_or_empty(name)).alias(name)
            for name in ("text", *version_cols)
        )
    )
    # Pass the trees through a generator so Spark evaluates them once, regardless of how many fields are read.
    with_trees = documents.select(
        F.struct("*").alias("row"), F.explode_outer(F.array(trees)).alias("trees")
    )
    original = F.col("trees.text")

    def compare_to_original(name: str) -> Column:
        version = F.col("trees")[name]
        return let(
            compare_trees(original, version),
            lambda diff: diff.withField("fingerprint", version["root"]),
        )

    return with_trees.select(
        "row",
        original["root"].alias("fingerprint"),
        *(compare_to_original(v).alias(v) for v in version_cols),
    )


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two corpus snapshots, returning doc_id, `change` and the old and new fingerprints.

    A text with the same id in both snapshots is 'unchanged'. An id with exactly one text removed and one added is
    'edited' and includes the likeness and paragraph numbers from `compare_trees`. Any other text is 'removed' or
    'added', including those with a null id. Only root hashes and the trees of edited documents are shuffled.
    Rows are deduplicated, null text is treated as empty, and other columns are ignored.
    """
    with workspace(old.sparkSession) as scratch:
        trees = {
            "old": scratch.save(fingerprint_documents(old)),
            "new": scratch.save(fingerprint_documents(new)),
        }
        root_cols = [f"{side}_fingerprint" for side in trees]
        old_trees, new_trees = (
            df.withColumn(root_col, F.col("fingerprint"))
            for df, root_col in zip(trees.values(), root_cols)
        )
        root_aggs = [F.max(root_col).alias(root_col) for root_col in root_cols]
        versions = old_trees.unionByName(new_trees, allowMissingColumns=True).groupBy(
            "doc_id", "fingerprint"
        )
        change_type = (
            F.when(F.isnull(root_cols[0]), "added")
            .when(F.isnull(root_cols[1]), "removed")
            .otherwise("unchanged")
        )
        versions = scratch.save(
            versions.agg(*root_aggs).select(
                "doc_id", change_type.alias("change"), *root_cols
            )
        )

        changed = (
            versions.filter("change != 'unchanged'")
            .groupBy("doc_id")
            .agg(*root_aggs, F.count("*").alias("n"))
        )
        edited = diffs = scratch.save(changed.filter("n = 2").drop("n").dropna())
        for side, df in trees.items():
            side_trees = df.withColumnsRenamed(
                {"fingerprint": f"{side}_fingerprint", "tree": side}
            )
            side_trees = lookup_join(
                side_trees, edited, ["doc_id", f"{side}_fingerprint"], "left_semi"
            ).dropDuplicates(["doc_id"])
            diffs = diffs.join(side_trees.select("doc_id", side), "doc_id")
        edits = F.inline(F.array(compare_trees(F.col("old"), F.col("new"))))
        diffs = diffs.select(
            "doc_id", F.lit("edited").alias("change"), *root_cols, edits
        ).drop("equal")

        added_or_removed = lookup_join(
            versions.filter("change != 'unchanged'"), edited, "doc_id", "left_anti"
        )
        not_edited = versions.filter("change = 'unchanged'").unionByName(
            added_or_removed
        )
        return materialize(diffs.unionByName(not_edited, allowMissingColumns=True))


def snapshot_changes(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Report the documents added, removed or edited between two snapshots, and which paragraphs changed."""
    return compare_snapshots(
        read_table(spark, old_dir, "documents"), read_table(spark, new_dir, "documents")
    )


def _digest(level: str, content: Column) -> Column:
    """Hash content with a tree-level prefix (domain separation), so a paragraph cannot collide with a section."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _parent_hash(level: str, children: Column) -> Column:
    return _digest(level, F.array_join(children["hash"], ""))


def _split_sections(leaves: Column) -> Column:
    def is_section_end(leaf: Column) -> Column:
        return (
            (leaf["size"] == 1)
            | (leaf["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | (leaf["number"] == F.size(leaves) - 1)
        )

    def build_section(first: Column, last: Column) -> Column:
        section_leaves = F.transform(
            F.sequence(first, last), lambda index: leaves[index]
        )
        return let(
            section_leaves,
            lambda children: F.struct(
                _parent_hash("section", children).alias("hash"),
                children.alias("paragraphs"),
            ),
        )

    def split_at(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda last, index: build_section(
                F.coalesce(F.get(ends, index - 1) + 1, F.lit(0)), last
            ),
        )

    return let(F.filter(leaves, is_section_end)["number"], split_at)


def _unmatched_paragraphs(tree: Column, other: Column) -> Column:
    """Return the paragraphs of `tree` that are missing from `other`. Only unmatched sections can contain any."""
    candidates = F.flatten(
        _unmatched_nodes(tree["sections"], other["sections"])["paragraphs"]
    )
    unmatched = let(
        candidates,
        lambda paragraphs: _unmatched_nodes(
            paragraphs, F.flatten(other["sections"]["paragraphs"])
        ),
    )
    return F.when(tree["root"] != other["root"], unmatched).otherwise(F.array())


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash is not in `other_nodes`, preserving their order.

    Scanning `other_nodes` for each node would be quadratic. Instead, the nodes are sorted by hash along with a start
    and an end sentinel for each missing hash, and those that fall between a pair of sentinels are selected.
    """

    def make_sort_key(digest: Column, position: Column | int) -> Column:
        return F.struct(digest.alias("hash"), F.lit(position).alias("place"))

    def select_between_sentinels(positions: Column) -> Column:
        def find_indices(sentinel: int) -> Column:
            return F.array_compact(
                F.transform(
                    positions,
                    lambda position, index: F.when(position == sentinel, index),
                )
            )

        index_ranges = F.zip_with(
            find_indices(_BEFORE_ALL),
            find_indices(_AFTER_ALL),
            lambda left, right: F.sequence(left + 1, right - 1),
        )
        return F.transform(F.flatten(index_ranges), lambda index: positions[index])

    missing_hashes = F.array_except(nodes["hash"], other_nodes["hash"])
    sentinels = F.transform(
        missing_hashes,
        lambda digest: F.array(
            make_sort_key(digest, _BEFORE_ALL), make_sort_key(digest, _AFTER_ALL)
        ),
    )
    sorted_keys = F.sort_array(
        F.concat(F.transform(nodes["hash"], make_sort_key), F.flatten(sentinels))
    )
    return F.transform(
        F.sort_array(let(sorted_keys["place"], select_between_sentinels)),
        lambda position: nodes[position],
    )
