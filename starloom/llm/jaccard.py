"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrays import is_duplicated, to_flat_numpy, lengths_to_parent_indices
from starloom.llm.documents import keep_distinct_documents
from starloom.llm.prefixes import PrefixFilter
from starloom.llm.shingles import build_shingle_sets
from starloom.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    map_groups,
    map_partitions,
)
from starloom.llm.tiles import TILE_KEYS, replicate_along_columns, replicate_along_rows
from starloom.llm.workspace import workspace
from starloom.operators.components import connected_components
from starloom.operators.frames import (
    aggregate,
    observe_row_count,
    with_columns,
    observe_metrics,
    project,
)
from starloom.operators.joins import skew_aware_join
from starloom.sources.scratch import stage

LINKS_PER_TASK = 2_000_000
# Fixed weight added to each set's token count, which bounds the number of sets per block.
_SET_OVERHEAD = 256
_SETS_PER_SLICE = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    frequent_from: int = 16,
    combination_size: int = 2,
    block_tokens: int = 250_000,
) -> DataFrame:
    """Group near duplicates, returning row_key, doc_id, n_shingles, component_id and is_kept for each input row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Each document is represented by its set of
    distinct `width`-word shingles; a shorter document forms a single shingle. Two documents share an edge
    if their Jaccard similarity is at least `percent` percent. `component_id` is the minimum id in the
    connected component, and `is_kept` flags that document.

    Shingles that occur in at least `frequent_from` sets are indexed in combinations of `combination_size`. A task
    compares at most about 2 * `block_tokens` shingles at once. These options affect performance, not results.

    A null, empty or blank text has no shingles and forms its own component. Texts are never truncated.
    Rows with a null id are matched normally, but never supply the component id and are kept only if all
    ids in the group are null. Duplicate rows get the same result, and `row_key` breaks ties between
    different texts with the same id. Empty input returns no rows.
    """
    prefixes = PrefixFilter(percent, combination_size)
    with workspace(docs.sparkSession, "near-duplicates") as persist_result:
        sets = build_shingle_sets(docs, width, percent, frequent_from)
        members, observation = observe_metrics(
            _assign_cells(sets.shared, prefixes, block_tokens),
            most_blocks="coalesce(max(blocks), 0)",
        )
        members = stage(members, "cells")
        roots = _find_connected_components(
            _verify_tiles(_build_overlapping_blocks(members), sets.shared, prefixes)
        )
        if observation.get["most_blocks"] > 1:
            tiles = _build_unresolved_tiles(
                members.filter("blocks > 1"), roots, block_tokens
            )
            roots = _find_connected_components(
                roots.unionByName(_verify_tiles(tiles, sets.shared, prefixes))
            )
        return persist_result(_assign_component_ids(sets.documents, roots))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the minimum id in each `find_near_duplicate_groups` group, preserving all columns."""
    return keep_distinct_documents(
        docs, find_near_duplicate_groups(docs, **options).filter("is_kept")
    )


def _assign_cells(
    sets: DataFrame, prefixes: PrefixFilter, block_tokens: int
) -> DataFrame:
    """Assign sets that share a signature to the same cell, returning cell, set_id, weight and blocks.

    A cell is keyed by the minimum set id with that signature. The many signatures of a group of
    similar sets therefore map to few cells, which limits how often each set is replicated in the shuffle.
    """

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_size(_SETS_PER_SLICE, batches):
            signatures = prefixes.signatures(batch)
            yield signatures._asdict() | {
                name: batch[name].take(signatures.owner) for name in ("set_id", "size")
            }

    postings = map_partitions(
        sets,
        compute_signatures,
        "signature long, set_id long, size int, reach long, indexed boolean",
    )
    shared_signatures = aggregate(
        postings,
        ["signature"],
        cell="min(set_id)",
        last="max(set_id)",
        smallest="min(IF(indexed, size, NULL))",
    ).filter("cell != last AND smallest IS NOT NULL")
    matched = skew_aware_join(
        postings, shared_signatures.drop("last"), "signature", "inner"
    ).filter("reach >= smallest")
    members = stage(
        project(matched, "cell", "set_id", weight=f"size + {_SET_OVERHEAD}").distinct(),
        "members",
    )
    block_counts = aggregate(
        members, ["cell"], blocks=_block_count("true", block_tokens)
    )
    return skew_aware_join(members, block_counts, "cell", "inner")


def _block_count(condition: str, block_tokens: int) -> str:
    return f"least(count_if({condition}), ceil(sum(IF({condition}, weight, 0)) / {block_tokens:d}))"


def _build_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Hash each member into up to two blocks of its cell. A small cell forms a single tile.

    The overlap connects the blocks, so a very large group of similar sets is merged in linear time.
    """
    block_exprs = ", ".join(
        f"pmod(xxhash64({seed}, cell, set_id), blocks)" for seed in (1, 2)
    )
    assignments = project(
        members,
        "cell",
        "set_id",
        root="set_id",
        tile_row=f"explode(array_distinct(array({block_exprs})))",
    )
    return with_columns(assignments, tile_column="0L")


def _build_unresolved_tiles(
    members: DataFrame, roots: DataFrame, block_tokens: int
) -> DataFrame:
    """Build tiles that pair each member outside its cell's largest component with every other member of the cell."""
    members = stage(_with_root(members, roots), "crowded")
    components = aggregate(members, ["cell", "root"], total="sum(weight)")
    members = skew_aware_join(
        members,
        aggregate(components, ["cell"], main="max(struct(total, root)).root"),
        "cell",
        "inner",
    )
    members = stage(
        project(
            members,
            "cell",
            "set_id",
            "root",
            "weight",
            "blocks",
            is_outside="root != main",
        ),
        "sides",
    )
    grid_sizes = aggregate(
        members, ["cell"], outside_blocks=_block_count("is_outside", block_tokens)
    ).filter("outside_blocks > 0")
    members = skew_aware_join(members, grid_sizes, "cell", "inner")
    unresolved = replicate_along_rows(
        members.filter("is_outside"), "set_id", "outside_blocks", "blocks"
    )
    all_members = replicate_along_columns(members, "set_id", "outside_blocks", "blocks")
    return unresolved.unionByName(all_members).select(
        "cell", "set_id", "root", *TILE_KEYS
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        rows, project(roots, set_id="child", root="parent"), "set_id"
    )
    return with_columns(joined, root="coalesce(root, set_id)")


def _verify_tiles(
    tiles: DataFrame, sets: DataFrame, prefixes: PrefixFilter
) -> DataFrame:
    tiled_sets = skew_aware_join(tiles, sets, "set_id", "inner")
    return map_groups(
        tiled_sets,
        ["cell", *TILE_KEYS],
        partial(_link_tile, prefixes),
        "child long, parent long",
    )


def _link_tile(prefixes: PrefixFilter, tile: pa.Table) -> Columns:
    """Probe the tile's signature index with each set and verify the candidates by their exact overlap.

    Pairs already in the same component are skipped, so n sets produce at most n - 1 edges.
    """
    tile = tile.sort_by("size")
    sizes = to_flat_numpy(tile["size"])
    roots = to_flat_numpy(tile["root"]).copy()
    signatures = prefixes.signatures(tile)
    unique_signatures, signature_ids = np.unique(
        signatures.signature, return_inverse=True
    )
    index = _build_bit_matrix(
        signature_ids[signatures.indexed],
        signatures.owner[signatures.indexed],
        len(unique_signatures),
        len(tile),
    )
    probes = np.split(
        signature_ids, np.searchsorted(signatures.owner, np.arange(1, len(tile)))
    )
    token_bitsets = _build_token_bitsets(tile)
    edges = []
    for row in range(1, len(tile)):
        is_hit = np.unpackbits(
            np.bitwise_or.reduce(index[probes[row]]).view(np.uint8),
            count=row,
            bitorder="little",
        )
        candidates = np.flatnonzero(is_hit & (roots[:row] != roots[row]))
        overlap = np.bitwise_count(token_bitsets[candidates] & token_bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        for other_root in set(
            roots[
                candidates[prefixes.is_similar(overlap, sizes[candidates], sizes[row])]
            ].tolist()
        ):
            edges.append((other_root, roots[row]))
            roots[roots == other_root] = roots[row]
    return {
        "child": [max(edge) for edge in edges],
        "parent": [min(edge) for edge in edges],
    }


def _build_token_bitsets(tile: pa.Table) -> np.ndarray:
    """Encode each set as a bitset over the tokens that occur in more than one set in the tile."""
    tokens = to_flat_numpy(tile["tokens"])
    is_shared = is_duplicated(tokens)
    vocabulary, token_indices = np.unique(tokens[is_shared], return_inverse=True)
    set_indices = lengths_to_parent_indices(
        to_flat_numpy(pc.list_value_length(tile["tokens"]))
    )
    return _build_bit_matrix(
        set_indices[is_shared], token_indices, len(tile), len(vocabulary)
    )


def _build_bit_matrix(
    row_indices: np.ndarray, col_indices: np.ndarray, n_rows: int, n_cols: int
) -> np.ndarray:
    bits = np.zeros((n_rows, n_cols // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits.reshape(-1),
        row_indices * bits.shape[1] + col_indices // 64,
        1 << (col_indices % 64).astype(np.uint64),
    )
    return bits


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked set to its component's minimum id. Contracting edges per partition first saves iterations."""
    edges, get_edge_count = observe_row_count(edges)
    edges = stage(edges, "links")
    partitioned = edges.repartition(max(1, ceil(get_edge_count() / LINKS_PER_TASK)))
    return connected_components(
        map_partitions(partitioned, _contract_edges, "child long, parent long")
    )


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    """Contract a partition's edges so that each node points directly to the minimum node of its local component."""
    endpoints = [
        np.stack((to_flat_numpy(batch["child"]), to_flat_numpy(batch["parent"])))
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[parent]
    yield {"child": nodes[is_child], "parent": nodes[parent[is_child]]}


def _assign_component_ids(documents: DataFrame, roots: DataFrame) -> DataFrame:
    non_empty = _with_root(documents.filter("size > 0"), roots)
    representatives = aggregate(
        non_empty, ["root"], leader="min(struct(doc_id IS NULL, doc_id, row_key))"
    )
    output_cols = ("row_key", "doc_id", "size AS n_shingles")
    grouped = project(
        skew_aware_join(non_empty, representatives, "root"),
        *output_cols,
        component_id="leader.doc_id",
        is_kept="row_key = leader.row_key",
    )
    return grouped.unionByName(
        project(
            documents.filter("size = 0"),
            *output_cols,
            component_id="doc_id",
            is_kept="true",
        )
    )
