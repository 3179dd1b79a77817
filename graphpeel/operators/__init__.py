"""Graph operators over DataFrames: construction, validation, peeling, components."""

from graphpeel.operators.components import (
    component_edges,
    component_sizes,
    component_vertices,
    connected_components,
    largest_component,
    nearest_group,
    top_component,
)
from graphpeel.operators.core import PeelResult, core_degrees, k_core, peel_once
from graphpeel.operators.graph import (
    MultigraphError,
    build_graph_vertices,
    canonical_edges,
    degrees,
    feed_pairs,
    graph_vertex_ids,
    label_vertices,
    min_degree_vertices,
    parallel_edges,
    restrict_edges,
    restrict_vertices,
    undirected_edges,
    vertex_count,
    vertex_names,
)
from graphpeel.operators.retention import retention_picks

__all__ = [
    "MultigraphError",
    "PeelResult",
    "build_graph_vertices",
    "canonical_edges",
    "component_edges",
    "component_sizes",
    "component_vertices",
    "connected_components",
    "core_degrees",
    "degrees",
    "feed_pairs",
    "graph_vertex_ids",
    "k_core",
    "label_vertices",
    "largest_component",
    "min_degree_vertices",
    "nearest_group",
    "parallel_edges",
    "peel_once",
    "restrict_edges",
    "restrict_vertices",
    "retention_picks",
    "top_component",
    "undirected_edges",
    "vertex_count",
    "vertex_names",
]
