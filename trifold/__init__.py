"""trifold: exact triangle counting on large graphs with Spark DataFrames.

Edges arrive as text lines or as any table with two id columns.  They are
cleaned into a simple undirected graph, triangles are found once each in
degree order, and the results are reported in vertex-id order: per-anchor
counts, their running total and the total for the graph.  Every step is a
function from DataFrame to DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
