"""Connected components of ids linked by shared values."""

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, explode_variants, project
from starloom.operators.joins import skew_aware_join
from starloom.sources.scratch import stage


def link_by_shared_value(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Build edges (`child`, `parent`) from each node to the smallest node with the same non-null value.

    A value shared by n nodes produces n - 1 edges rather than one per pair.
    """
    node_values = project(df, child=node_column, shared=value_column).filter(
        "child IS NOT NULL AND shared IS NOT NULL"
    )
    parents = aggregate(
        node_values, ["shared"], parent="min(child)", largest="max(child)"
    ).filter("parent != largest")
    return (
        skew_aware_join(node_values, parents, "shared", "inner")
        .filter("child != parent")
        .select("child", "parent")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`child` > `parent`) until each child's only parent is the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths at least halve with each iteration, the edge count
    never grows, and neighbours are only aggregated, never collected into lists.
    """
    edges = stage(edges, "edges")
    while not _has_single_parent_per_child(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges


def _min_parent_per_child(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["child"], smallest="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = project(_min_parent_per_child(edges), "smallest", parent="child")
    return project(
        skew_aware_join(edges, grandparents, "parent"),
        "child",
        parent="coalesce(smallest, parent)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each child's smallest parent and reattach its other parents to that node."""
    with_min_parent = skew_aware_join(
        edges, _min_parent_per_child(edges), "child", "inner"
    )
    return project(
        with_min_parent, child="IF(parent = smallest, child, parent)", parent="smallest"
    ).distinct()


def _has_single_parent_per_child(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = explode_variants(
        edges,
        [
            {"node": "child", "is_child": "true"},
            {"node": "parent", "is_child": "false"},
        ],
    )
    return (
        aggregate(endpoints, ["node"], is_inner="bool_or(is_child) AND count(*) > 1")
        .filter("is_inner")
        .isEmpty()
    )
