"""Find connected components within groups of any size, without collecting a group or enumerating its pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gridledger.llm.batches import map_groups
from gridledger.operators.lookup import lookup_join
from gridledger.runtime.scratch import materialize

# Takes a block's payloads and returns a function that maps two arrays of row indices to a pairwise match matrix.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Maximum number of 64-bit words in the prefilter bitmap, regardless of the number of ids.
PREFILTER_WORDS = 1 << 20
# The cost of pivot comparisons does not depend on block size, and smaller blocks reduce task skew.
PIVOT_BLOCK_SHARE = 1 / 8


def link_around_pivots(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_cost: int
) -> DataFrame:
    """Hash-partition each group into small blocks, replicate its pivot to each, and link matches within each block.

    ``members`` has ``group``, ``doc_id``, ``cost`` and ``centrality``; ``payloads`` has ``doc_id`` and ``payload``.
    The pivot is the member with the highest centrality. Each member is returned with ``root``, the smallest id in its
    connected component within the block.

    Single-block groups are fully resolved, so only multi-block groups retain their ``payload``. In those, the pivot
    connects members across blocks, so a cluster of near-duplicates costs one comparison per member. Members that are
    not connected to the pivot are flagged ``is_stray`` and may still match a member of another block.
    """
    pivot = F.max(struct("centrality", "doc_id"))["doc_id"].alias("pivot")
    block_count = _num_blocks(col("cost"), PIVOT_BLOCK_SHARE * block_cost).alias(
        "blocks"
    )
    groups = members.groupBy("group").agg(pivot, block_count)
    assigned = lookup_join(
        members.drop("centrality"), groups, ["group"], "inner"
    ).withColumn("block", _assign_block("blocks"))
    pivot_columns = {"doc_id": col("pivot"), "cost": lit(0)}
    blocks = assigned.filter(col("doc_id") != col("pivot")).unionByName(
        assigned.withColumns(pivot_columns).distinct()
    )
    with_payloads = lookup_join(
        blocks, _prefilter_payloads(payloads, members), ["doc_id"]
    )
    payload_type = dict(payloads.dtypes)["payload"]
    schema = f"group long, doc_id long, root long, cost long, is_stray boolean, payload {payload_type}"
    return materialize(
        _compare_within_groups(
            with_payloads,
            ["group", "block"],
            partial(_link_block, matcher=matcher),
            schema,
        )
    )


def link_strays(members: DataFrame, matcher: Matcher, block_cost: int) -> DataFrame:
    """Compare each ``is_stray`` member with its whole group, by block pair. Other members are already connected.

    Returns a reduced set of links (``doc_id``, ``root``) with the same connectivity as the matching pairs.
    """
    link_fn = partial(_link_block_pair, matcher=matcher)
    return _compare_within_groups(
        _build_block_pairs(members, block_cost),
        ["group", "left", "right"],
        link_fn,
        "doc_id long, root long",
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` in a two-column edge list to ``component_id``, the smallest id in its component.

    Each iteration links a node to its minimum parent's minimum parent, and relinks its other parents to the minimum
    parent (Liu and Tarjan, SOSA 2019). Near-duplicate graphs are almost star-shaped, so they converge quickly.
    """
    while True:
        src, dst = map(col, links.columns)
        edges = links.filter(src != dst).select(greatest(src, dst), least(src, dst))
        edges = materialize(edges.toDF("node", "parent").distinct())
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        ancestors = materialize(
            lookup_join(
                lookup_join(edges, min_parents, ["node"]),
                min_parents.toDF("parent", "above"),
                ["parent"],
            )
        )
        is_min_parent = col("parent") == col("least")
        if ancestors.filter(~is_min_parent | col("above").isNotNull()).isEmpty():
            return edges.toDF("doc_id", "component_id")
        new_src = when(is_min_parent, col("node")).otherwise(col("least"))
        links = ancestors.select(
            new_src.alias("node"), coalesce("above", "parent").alias("parent")
        )


def _prefilter_payloads(payloads: DataFrame, members: DataFrame) -> DataFrame:
    """Drop non-member payloads before the shuffle, using a fixed-size broadcast bitmap. Allows false positives."""
    id_hash = xxhash64("doc_id")
    word_index = pmod(shiftright(id_hash, 6), lit(PREFILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(id_hash, lit(64)).cast("int")
    )
    bitmap = members.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return payloads.join(broadcast(bitmap), is_set, "left_semi")


def _num_blocks(cost: Column, block_cost: float) -> Column:
    return floor(F.sum(cost) / block_cost) + 1


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _build_block_pairs(members: DataFrame, block_cost: int) -> DataFrame:
    """Hash stray and already connected members into separate blocks, and pair each stray block with every block."""
    is_stray = col("is_stray")
    groups = members.groupBy("group").agg(
        _num_blocks(when(is_stray, col("cost")), block_cost).alias("stray_blocks"),
        _num_blocks(when(~is_stray, col("cost")), block_cost).alias("settled_blocks"),
    )
    num_stray_blocks = col("stray_blocks")
    block = when(is_stray, _assign_block("stray_blocks")).otherwise(
        num_stray_blocks + _assign_block("settled_blocks")
    )
    num_pairs = num_stray_blocks + when(is_stray, col("settled_blocks")).otherwise(0)
    paired_block = explode(sequence(lit(0), num_pairs - 1)).alias("partner")
    unresolved = lookup_join(
        members, groups.filter(num_stray_blocks.isNotNull()), ["group"], "inner"
    )
    paired = unresolved.select(
        "group", "doc_id", "payload", block.alias("block"), paired_block
    )
    pair_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return paired.withColumns(pair_keys).drop("partner")


def _compare_within_groups(
    blocks: DataFrame,
    keys: list[str],
    link_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return map_groups(blocks.repartition(*keys).distinct(), keys, link_fn, schema)


def _link_block(block: pa.Table, matcher: Matcher) -> pa.Table:
    doc_ids = block["doc_id"].to_numpy()
    all_rows = np.arange(len(block))
    match_fn = matcher(block["payload"].combine_chunks())
    pivot = np.flatnonzero(doc_ids == block["pivot"][0].as_py())[:1]
    (matches_pivot,) = match_fn(pivot, all_rows)
    labels = np.where(matches_pivot, pivot, all_rows)
    unmatched_rows = np.flatnonzero(~matches_pivot & (all_rows != pivot))
    if len(unmatched_rows):
        row, column = np.nonzero(match_fn(unmatched_rows, all_rows))
        labels = _merge_components(labels, unmatched_rows[row], column)
    # Single-block groups are fully resolved. Other groups retain their payloads so strays can be compared across blocks.
    is_resolved = np.full(len(block), block["blocks"][0].as_py() == 1)
    links = {
        "group": block["group"],
        "doc_id": doc_ids,
        "root": _min_id_per_component(doc_ids, labels),
        "cost": block["cost"],
    }
    payloads = block["payload"].take(pa.array(all_rows, mask=is_resolved))
    return pa.table(
        {
            **links,
            "is_stray": (labels != labels[pivot]) & ~is_resolved,
            "payload": payloads,
        }
    )


def _link_block_pair(block_pair: pa.Table, matcher: Matcher) -> pa.Table:
    doc_ids = block_pair["doc_id"].to_numpy()
    block = block_pair["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    row, column = np.nonzero(
        matcher(block_pair["payload"].combine_chunks())(left, right)
    )
    roots = _min_id_per_component(
        doc_ids, _merge_components(np.arange(len(block_pair)), left[row], right[column])
    )
    return pa.table({"doc_id": doc_ids, "root": roots}).filter(roots != doc_ids)


def _merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of linked rows with vectorized union-find. A label is the index of a representative row."""
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _min_id_per_component(doc_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, labels, doc_ids)
    return min_ids[labels]
