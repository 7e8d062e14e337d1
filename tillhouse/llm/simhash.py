"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints within Hamming distance r match on at least one of r + 1 bit bands, so each distinct fingerprint is
assigned to one bucket per band. The same holds for a bucket's unmasked bits, so oversized buckets are banded
recursively until none exceeds the tree size. Buckets are grouped into shards with one tree per shard. The trees are
joined to their probes with a broadcast join if they fit the session's broadcast threshold, and with a shuffle join
otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import slice_by_bytes
from tillhouse.llm.bk_tree import build_tree, search
from tillhouse.llm.corpus import (
    KEY,
    key_columns,
    join_one_row_per_key,
    pack_rows,
    read_table,
    text_or_empty,
    workspace,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.sources.scratch import ScratchDir, materialize

_SHINGLE_BATCH_SIZE = 1 << 15
_PROBES_PER_ROW = 2048
# Ratio of the maximum bucket size to the target shard size. Smaller trees are faster to search.
_SHARD_HEADROOM = 16


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed SimHash fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A text that is null or has no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = (
            text
            for rows in slice_by_bytes(texts)
            for text in texts[rows].cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return simhash_udf(F.coalesce(text, F.lit("")))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, tree_size: int = 8192
) -> DataFrame:
    """Cluster (`id`, `fingerprint`) rows, returning each distinct fingerprint and its `group_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `group_id` is the minimum id
    in the connected component. Fingerprints are deduplicated before the search, and each task returns a spanning
    forest instead of all its edges. `tree_size` only affects speed and memory use.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63 bits")
    with workspace(fingerprints.sparkSession) as scratch:
        distinct_fingerprints = scratch.save(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
        )
        trees = scratch.save(
            _build_bk_trees(
                _assign_shards(
                    distinct_fingerprints, max_distance + 1, tree_size, scratch
                )
            )
        )
        chunk_starts = F.explode(
            F.sequence(F.lit(1), F.size("fingerprints"), F.lit(_PROBES_PER_ROW))
        )
        probes = F.slice("fingerprints", F.col("first"), _PROBES_PER_ROW).alias(
            "probes"
        )
        probes = (
            trees.withColumn("first", chunk_starts)
            .select("shard", probes)
            .repartition("shard")
        )
        probes_with_trees = probes.join(
            F.broadcast(trees) if fits_broadcast(trees) else trees, "shard"
        )
        edges = probes_with_trees.mapInArrow(
            partial(_find_edges, max_distance), "left long, right long"
        )

        components = connected_components(
            distinct_fingerprints, "fingerprint", edges
        ).withColumnRenamed("group_id", "root")
        min_ids = components.groupBy("root").agg(
            F.min("id").alias("least"), F.count("*").alias("members")
        )
        with_min_ids = lookup_join(
            components,
            scratch.save(min_ids.filter("members > 1").drop("members")),
            "root",
        )
        return materialize(
            with_min_ids.select(
                "fingerprint", F.coalesce("least", "id").alias("group_id")
            )
        )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `KEY`, doc_id, `fingerprint` and `component_id`, the minimum doc_id in its component.

    Texts that are null or have no words get fingerprint 0, which is matched like any other. Null ids and duplicate
    rows are preserved. `component_id` is null only if every id in the component is null; the `component` column
    still distinguishes such components. Other columns are ignored.
    """
    with workspace(documents.sparkSession) as scratch:
        fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
        fingerprints = scratch.save(
            documents.select(*key_columns(), "doc_id", fingerprint)
        )
        keyed_fingerprints = fingerprints.select(
            F.struct(*KEY, "doc_id").alias("id"), "fingerprint"
        )
        groups = group_fingerprints(keyed_fingerprints, max_distance).withColumnRenamed(
            "group_id", "component"
        )
        return materialize(
            lookup_join(fingerprints, groups, "fingerprint").withColumn(
                "component_id", F.col("component.doc_id")
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each `find_near_duplicates` component, preserving all columns.

    Ties are broken by a hash of the text, and only one copy of a duplicate row is kept. All texts with no words
    belong to the same component.
    """
    components = find_near_duplicates(documents, shingle_words, max_distance)
    representatives = components.filter(
        F.struct(*KEY) == F.col("component").dropFields("doc_id")
    )
    representative_keys = materialize(
        representatives.groupBy(KEY).agg(F.count("*").alias("n_rows"))
    )
    return join_one_row_per_key(pack_rows(documents), representative_keys).select(
        "row.*"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group those connected by a Hamming distance of at most two."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(42))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while block := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(block) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _assign_shards(
    distinct_fingerprints: DataFrame, n_bands: int, tree_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return (`shard`, `fingerprint`) rows such that every near-duplicate pair shares at least one shard.

    A bucket contains the fingerprints that match on the bits in its `mask`. Singleton buckets are dropped.
    """
    should_split = (F.col("count") > tree_size) & (F.bit_count("mask") <= 64 - n_bands)
    pending, masks = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    assignments, n_assigned = [], 0
    while masks:
        extended_masks = F.create_map(
            *(
                F.lit(entry)
                for mask in masks
                for entry in (mask, _extend_mask(mask, n_bands))
            )
        )
        bucketed = pending.withColumn("mask", F.explode(extended_masks[F.col("mask")]))
        bucketed = bucketed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes, metrics = scratch.save_measured(
            bucketed.groupBy("mask", "bits").count().filter("count > 1"),
            masks=F.collect_set(F.when(should_split, F.col("mask"))),
            members=F.sum(F.when(~should_split, F.col("count"))),
        )
        with_sizes = lookup_join(bucketed, bucket_sizes, ["mask", "bits"], "inner")
        assignments.append(with_sizes.filter(~should_split))
        masks, n_assigned = metrics["masks"], n_assigned + (metrics["members"] or 0)
        if masks:
            pending = scratch.save(
                with_sizes.filter(should_split).select("fingerprint", "mask").distinct()
            )
    shard = F.pmod(
        F.xxhash64("mask", "bits"), F.lit(1 + n_assigned * _SHARD_HEADROOM // tree_size)
    )
    return reduce(DataFrame.unionByName, assignments).select(
        shard.alias("shard"), "fingerprint"
    )


def _extend_mask(mask: int, n_bands: int) -> list[int]:
    """Split a signed mask's unset bits into bands round-robin, and return the mask extended with each band."""
    unset_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    return [mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _build_bk_trees(assignments: DataFrame) -> DataFrame:
    """Build one BK-tree per shard, returned as a row of `fingerprints` and their `parents`."""

    @F.arrow_udf("array<int>")
    def build_tree_udf(shards: pa.Array) -> pa.Array:
        return pa.array(
            [build_tree(shard.values.to_numpy()) for shard in shards],
            pa.list_(pa.int32()),
        )

    fingerprints_by_shard = assignments.groupBy("shard").agg(
        F.collect_set("fingerprint").alias("fingerprints")
    )
    return fingerprints_by_shard.withColumn("parents", build_tree_udf("fingerprints"))


def _find_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["fingerprints"], batch["parents"], batch["probes"]):
            fingerprints, parents, probes = (cell.values.to_numpy() for cell in row)
            vertices = np.sort(fingerprints)
            probe_to_vertex = np.searchsorted(vertices, probes)
            node_to_vertex = np.searchsorted(vertices, fingerprints)
            roots = np.arange(len(vertices))
            for probe_indices, node_indices in search(
                fingerprints, parents, probes, radius
            ):
                _union_sets(
                    roots, probe_to_vertex[probe_indices], node_to_vertex[node_indices]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
            if len(non_roots):
                yield pa.record_batch(
                    {"left": vertices[non_roots], "right": vertices[roots[non_roots]]}
                )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every element points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
