"""Iterative graph algorithms that converge in far fewer iterations than the depth of the graph.

Connected components and tree traversals take a number of iterations logarithmic in their size. So do path
searches, as long as shortcutting keeps in-degrees low. Otherwise, an iteration advances only as many levels as
the shortcuts span. Each iteration runs a few aggregations and lookup joins over materialized tables, so
high-degree nodes do not cause skew and a lost executor costs only a task retry.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.joins import lookup_join
from feedgate.sources.scratch import Snapshot, new_folder, snapshot, snapshot_to_parquet

# Shortcut lengths in a cycle double every iteration, so they are clamped to a value far above any real path length.
_INFINITE_LENGTH = 2**40
_ITERATIONS_PER_TABLE_WRITE = 4
# Shortcutting nodes with multiple parents adds edges, so it is enabled only after _SHALLOW_PASSES iterations.
_SHALLOW_PASSES, _FEW_PARENTS = 3, 16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node of the undirected ``input_edges (a, b)`` with integer ids.

    A component is identified by its smallest node id. Each iteration contracts every node into its first
    neighbour in a new random order, roughly halving any chain (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). The first iteration orders by id, which collapses stars immediately.
    """
    edges = snapshot(_normalize_edges(input_edges, "a", "b"))
    mappings = [_merge_into_neighbours(edges.rows, lambda node: node)]
    while (
        edges := _checkpoint_iteration(
            _contract_edges(edges.rows, mappings[-1]), len(mappings)
        )
    ).n_rows:
        mappings.append(
            _merge_into_neighbours(
                edges.rows, lambda node: F.xxhash64(node, F.lit(len(mappings)))
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.narrowed(
            labels.rows.select(
                F.col("node").alias("label"), F.col("label").alias("final")
            )
        )
        joined = lookup_join(mapping.rows, final_labels, ["label"], "left")
        labels = mapping.narrowed(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )

    members = snapshot(labels.rows).rows
    components = members.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, ["label"]).select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    ordered = edges.filter(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    )
    return ordered.distinct()


def _merge_into_neighbours(
    edges: DataFrame, rank: Callable[[Column], Column]
) -> Snapshot:
    a, b = F.col("a"), F.col("b")
    min_endpoint = F.when(rank(a) <= rank(b), a).otherwise(b).alias("label")
    candidates = edges.select(F.explode(F.array(a, b)).alias("node"), min_endpoint)
    return snapshot(
        candidates.groupBy("node").agg(
            F.min_by("label", rank(F.col("label"))).alias("label")
        )
    )


def _contract_edges(edges: DataFrame, mapping: Snapshot) -> DataFrame:
    for endpoint in ("a", "b"):
        labels = mapping.rows.select(
            F.col("node").alias(endpoint), F.col("label").alias(f"{endpoint}_label")
        )
        edges = lookup_join(edges, mapping.narrowed(labels), [endpoint])
    return _normalize_edges(edges, "a_label", "b_label")


def _checkpoint_iteration(df: DataFrame, iteration: int, **metrics: Column) -> Snapshot:
    """Materialize an iteration's result, periodically writing it to Parquet to reset the size estimate.

    A checkpoint inherits the planner's size estimate, whose number of digits multiplies with each iteration.
    """
    if iteration % _ITERATIONS_PER_TABLE_WRITE:
        return snapshot(df, **metrics)
    return snapshot_to_parquet(new_folder(df.sparkSession, "graph"), df, **metrics)


def propagate_ancestor_bits(nodes: DataFrame) -> DataFrame:
    """Add ``root`` and ``inherited``, the bitwise OR of all ancestors' bits, to ``nodes (node, parent, bits)``.

    Each node has at most one parent, which must be in ``nodes``. Both columns are null for nodes in or downstream
    of a cycle. Pointer jumping doubles the distance covered in each iteration.
    """
    ancestor = F.col("above")
    inherited = F.col("inherited")
    initial_state = nodes.withColumns(
        {"above": F.col("parent"), "root": F.col("node"), "inherited": F.lit(0)}
    )
    state = snapshot(initial_state, open=F.count("above"))
    n_unresolved = None
    for iteration in count(1):
        if state.metrics["open"] in (0, n_unresolved):
            break
        n_unresolved = state.metrics["open"]
        ancestor_state = F.struct(
            "above", "root", inherited.bitwiseOR(F.col("bits")).alias("bits")
        ).alias("further")
        ancestors = state.narrowed(
            state.rows.select(F.col("node").alias("above"), ancestor_state)
        )
        updated = lookup_join(
            state.rows.filter(ancestor.isNotNull()), ancestors, ["above"]
        ).withColumns(
            {
                "above": F.col("further.above"),
                "root": F.col("further.root"),
                "inherited": inherited.bitwiseOR(F.col("further.bits")),
            }
        )
        resolved = state.rows.filter(ancestor.isNull())
        state = _checkpoint_iteration(
            resolved.unionByName(updated.drop("further")),
            iteration,
            open=F.count("above"),
        )
    result_cols = {
        name: F.when(ancestor.isNull(), F.col(name)) for name in ("root", "inherited")
    }
    return state.rows.withColumns(result_cols).drop("above")


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(node, length)`` for the longest path ending at each node of the directed ``edges (parent, node)``.

    ``length`` is the number of edges, or null for nodes in or downstream of a cycle.
    """
    sources = edges.select(
        F.explode(F.array("parent", "node")).alias("node"), F.lit(0).alias("origin")
    )
    # Each iteration resolves at least one more node until no resolvable nodes remain.
    nodes = _relax_edges(
        edges, sources, F.max, progress=F.count_if(F.col("n_parents") == 0)
    )
    return nodes.select(
        "node", F.when(F.col("n_parents") == 0, F.col("best.length")).alias("length")
    )


def multi_source_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, length, origin)`` for each node reachable from ``sources (node, origin)``.

    ``length`` is the minimum number of ``edges (parent, node)`` from any source. Ties are broken by the
    smallest ``origin``, which must be an integer.
    """
    # Paths improve monotonically, so these totals are unchanged if and only if no path changed.
    totals = [
        F.sum(F.col(f"best.{name}").cast("decimal(38,0)"))
        for name in ("length", "origin")
    ]
    nodes = _relax_edges(
        edges, sources, F.min, progress=F.concat_ws(" ", F.count("best"), *totals)
    )
    return nodes.filter(F.col("best").isNotNull()).select(
        "node", "best.length", "best.origin"
    )


def _relax_edges(
    edges: DataFrame, sources: DataFrame, agg_func: Callable, progress: Column
) -> DataFrame:
    """Propagate the best known paths along the edges until the ``progress`` aggregate stops changing.

    The state has one row per edge, plus one row with a null parent for each node's current best path.
    """
    edge_paths = edges.select(
        "node", "parent", _path(F.lit(1), F.lit(None)).alias("path")
    )
    source_paths = sources.select(
        "node", _path(F.lit(0), F.col("origin")).alias("path")
    )
    state = edge_paths.unionByName(source_paths, allowMissingColumns=True)
    prev_progress = None
    for iteration in count(1):
        checkpointed = _checkpoint_iteration(
            state.groupBy("node", "parent").agg(agg_func("path").alias("path")),
            iteration,
        ).rows
        nodes = snapshot(
            _summarise_nodes(checkpointed), progress=progress, edges=F.sum("n_parents")
        )
        if not nodes.metrics["edges"] or nodes.metrics["progress"] == prev_progress:
            return nodes.rows
        state = _extend_paths(checkpointed, nodes, iteration > _SHALLOW_PASSES)
        prev_progress = nodes.metrics["progress"]


def _path(length: Column, origin: Column) -> Column:
    return F.struct(
        length.cast("bigint").alias("length"), origin.cast("bigint").alias("origin")
    )


def _summarise_nodes(state: DataFrame) -> DataFrame:
    is_edge = F.col("parent").isNotNull()
    return state.groupBy("node").agg(
        F.count("parent").alias("n_parents"),
        F.max("parent").alias("grandparent"),
        F.max(F.when(is_edge, F.col("path.length"))).alias("step"),
        F.max(F.when(~is_edge, F.col("path"))).alias("best"),
    )


def _extend_paths(state: DataFrame, nodes: Snapshot, is_deep: bool) -> DataFrame:
    """Extend each parent's best path to its children and replace edges with shortcuts to grandparents.

    Shortcutting parents with in-degree one halves every chain without adding edges. If ``is_deep`` is set, an edge
    is also shortcut when both endpoints have at most ``_FEW_PARENTS`` parents, which bounds the node's new
    in-degree by the square of that limit.
    """
    edges = state.filter(F.col("parent").isNotNull())
    parents = nodes
    length = F.col("path.length")
    n_parents = F.col("n_parents")
    shortcuts = F.when(n_parents == 1, F.array(F.struct("grandparent", "step")))
    if is_deep:
        low_degree = nodes.rows.filter(n_parents.between(1, _FEW_PARENTS)).select(
            "node", F.lit(True).alias("has_few")
        )
        edges = lookup_join(edges, nodes.narrowed(low_degree), ["node"], "left")
        parent_edge = F.struct(
            F.col("parent").alias("grandparent"), length.alias("step")
        )
        adjacency_lists = (
            edges.filter("has_few")
            .groupBy("node")
            .agg(F.collect_list(parent_edge).alias("steps"))
        )
        parents = snapshot(nodes.rows.join(adjacency_lists, "node", "left"))
        shortcuts = shortcuts.when(F.col("has_few"), F.col("steps"))

    edges = lookup_join(
        edges,
        parents.narrowed(parents.rows.withColumnRenamed("node", "parent")),
        ["parent"],
    )
    extended_paths = edges.filter(F.col("best").isNotNull()).select(
        "node",
        _path(
            F.least(F.col("best.length") + length, F.lit(_INFINITE_LENGTH)),
            F.col("best.origin"),
        ).alias("path"),
    )
    no_shortcut = F.array(
        F.struct(F.col("parent").alias("grandparent"), F.lit(0).alias("step"))
    )
    expanded_edges = edges.filter(n_parents > 0).select(
        "node", "path", F.inline(F.coalesce(shortcuts, no_shortcut))
    )
    shortcut_path = _path(
        F.least(F.col("step") + length, F.lit(_INFINITE_LENGTH)), F.lit(None)
    )
    next_edges = expanded_edges.select(
        "node", F.col("grandparent").alias("parent"), shortcut_path.alias("path")
    )
    best_paths = state.filter(F.col("parent").isNull())
    return best_paths.unionByName(next_edges).unionByName(
        extended_paths, allowMissingColumns=True
    )
