"""DataFrame-to-DataFrame operators of the triangle-counting jobs."""

from trifold.operators.edges import (
    adjacency_to_edges,
    anchor_vertices,
    distinct_edges,
    drop_self_loops,
    forward_adjacency,
    linked_anchor_pairs,
    orient_edges,
    vertex_degrees,
)
from trifold.operators.totals import (
    merge_vertex_counts,
    order_by_vertex,
    running_total,
    total_of_counts,
)
from trifold.operators.triangles import (
    closing_sets,
    common_forward_neighbors,
    edge_triangle_support,
    triangle_list,
    triangle_total,
    enumerate_triangles,
    triangles_by_min_vertex,
    triangles_per_vertex,
)

__all__ = [
    "adjacency_to_edges",
    "anchor_vertices",
    "closing_sets",
    "common_forward_neighbors",
    "distinct_edges",
    "drop_self_loops",
    "edge_triangle_support",
    "forward_adjacency",
    "linked_anchor_pairs",
    "merge_vertex_counts",
    "order_by_vertex",
    "orient_edges",
    "running_total",
    "total_of_counts",
    "triangle_list",
    "triangle_total",
    "enumerate_triangles",
    "triangles_by_min_vertex",
    "triangles_per_vertex",
    "vertex_degrees",
]
