"""Root finding, connected components and PageRank for graphs of any depth, using iterative joins.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after executor
loss to one iteration. Most posts are leaf nodes with no reactions, so each algorithm prunes them before iterating.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, expr, lit

from hubbub.functions.posts import sum_columns
from hubbub.operators.skew import fits_broadcast, lookup_join, salted_join
from hubbub.sources.folders import materialize, materialize_with_metrics

# Broadcast joins are cheap, so chain several before materializing the result.
_BROADCAST_STEPS = 5

DAMPING = 0.85
INFLUENCE_ITERATIONS = 20


def _pointer_jump(paths: DataFrame, pointers: DataFrame) -> DataFrame:
    """Extend each active path by following its endpoint's pointer. An endpoint with no pointer is the root."""
    next_hops = pointers.selectExpr(
        "node AS at", "root AS next_root", "depth AS next_depth", "open AS next_open"
    )
    can_broadcast = fits_broadcast(next_hops)
    for _ in range(_BROADCAST_STEPS if can_broadcast else 1):
        paths = paths.withColumn("at", col("root"))
        joined = (
            paths.join(broadcast(next_hops), "at", "left")
            if can_broadcast
            else salted_join(paths, next_hops, ["at"], "left")
        )
        paths = joined.selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_open, false) AS open",
        )
    return paths


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to rows of a unique ``node`` and its ``parent``; null if the path enters a cycle.

    Pointer jumping at least doubles path length per iteration, so a thread of depth `d` takes about ``log d`` of them.
    """
    parents = materialize(parents)
    pointers = parents.selectExpr(
        "node", "parent AS root", "1L AS depth", "true AS open"
    )
    paths = (
        parents.select("parent")
        .distinct()
        .selectExpr("parent AS node", "parent AS root", "0L AS depth")
    )
    resolved_paths = []
    while True:
        extended_paths, counts = materialize_with_metrics(
            _pointer_jump(paths, pointers),
            open=expr("count_if(open)"),
            ended=expr("count_if(NOT open)"),
        )
        resolved_paths.append(extended_paths.filter("NOT open"))
        # Each iteration resolves at least the shortest acyclic path. If none resolved, the rest all lead into cycles.
        if not counts["open"] or not counts["ended"]:
            break
        paths = extended_paths.filter("open")
        pointers = reduce(DataFrame.union, resolved_paths[:-1], extended_paths)

    roots = reduce(DataFrame.union, resolved_paths).selectExpr(
        "node AS parent", "root", "depth + 1 AS depth"
    )
    return lookup_join(parents, roots, ["parent"], "left", rereadable=True).select(
        *parents.columns, "root", "depth"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    relabelled = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return relabelled.withColumn(column, coalesce("_label", column)).select(df.columns)


def find_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of the two-column, undirected `edges` as ``(node, component)`` rows.

    A component is labelled by its smallest node, which is omitted from the output. Each pass hooks every node to
    its smallest neighbour with a lower ID and contracts the resulting trees to their roots, until no edges remain.
    Every two passes at least halve the number of nodes.
    """

    def canonicalize_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        ordered = (
            pairs.toDF("a", "b")
            .filter("a <> b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        )
        materialized, metrics = materialize_with_metrics(
            ordered.distinct(), count=F.count("*")
        )
        return materialized, metrics["count"]

    edges, edge_count = canonicalize_edges(edges)
    contractions = []
    while edge_count:
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent"), expr("count(*) > 1 AS forks")
        )
        roots, counts = materialize_with_metrics(
            find_roots(parents).selectExpr("node", "root AS component", "forks"),
            forks=count_if("forks"),
        )
        contractions.append(roots.drop("forks"))
        if not counts["forks"]:
            break
        # A leaf's only edge has already been contracted. Deduplicate the remaining edges before relabelling their
        # other endpoint, because identical rows cannot be salted across tasks.
        branching_nodes = roots.filter("forks").selectExpr("node AS high", "component")
        partly_relabelled = (
            lookup_join(edges, branching_nodes, ["high"], rereadable=True)
            .select("component", "low")
            .distinct()
        )
        edges, edge_count = canonicalize_edges(
            _relabel(partly_relabelled, "low", contractions[-1])
        )

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    while contractions:
        components = components.union(
            materialize(_relabel(contractions.pop(), "component", components))
        )
    return components


def with_component(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """Add ``component``: the smallest ID in each `node`'s connected component, or its own ID if isolated."""
    return materialize(
        _relabel(
            nodes.withColumn("component", col(node)),
            "component",
            find_components(edges),
        )
    )


def with_component_summary(
    nodes: DataFrame, edges: DataFrame, node: str, weight: str
) -> DataFrame:
    """Add each component's highest-weight node (``leader``), size (``members``) and total ``group_weight``."""
    members = with_component(nodes, edges, node)
    component_stats = members.groupBy("component").agg(
        expr(f"min(struct(-{weight} AS lightness, {node})).{node} AS leader"),
        expr("count(*) AS members"),
        expr(f"sum({weight}) AS group_weight"),
    )
    return lookup_join(
        members, materialize(component_stats), ["component"], rereadable=True
    ).drop("component")


def _propagate_weights(weighted_edges: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield each node's incoming weight for iterations 1 to `count`, as materialized ``(source, amount, number)``."""
    # Joins infer their own null filters. An explicit filter keeps an iteration's plan identical wherever it is
    # reused, so it is computed only once.
    has_target = "target IS NOT NULL"
    internal_edges = materialize(weighted_edges.filter("relays").drop("relays")).filter(
        has_target
    )
    can_broadcast = fits_broadcast(internal_edges)

    def join_outgoing_edges(contribs: DataFrame | None) -> DataFrame:
        if contribs is None:
            return weighted_edges.filter(has_target).withColumn("amount", lit(1.0))
        if can_broadcast:
            return contribs.join(broadcast(internal_edges), "source")
        return lookup_join(internal_edges, contribs, ["source"], rereadable=True)

    contribs = None
    for batch in batched(range(1, count + 1), _BROADCAST_STEPS if can_broadcast else 1):
        batch_contribs = []
        for iteration in batch:
            contribs = (
                join_outgoing_edges(contribs)
                .groupBy(col("target").alias("source"))
                .agg(expr("sum(amount * share) AS amount"))
            )
            batch_contribs.append(contribs.withColumn("number", lit(iteration)))
        materialized, metrics = materialize_with_metrics(
            reduce(DataFrame.union, batch_contribs), last=F.max("number")
        )
        yield materialized
        if metrics["last"] != batch[-1]:
            return
        contribs = materialized.filter(f"number = {batch[-1]}")


def influence(
    edges: DataFrame, iterations: int = INFLUENCE_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return unnormalised PageRank as ``(node, in_links, influence)``, given distinct ``(source, target)`` edges.

    Let ``c[0]`` be the initial rank of 1 at every node, and ``c[k]`` the contributions from propagating ``c[k-1]``
    along the edges. After `n` iterations the rank is ``(1 - damping) * (c[0] + ... + c[n-1]) + c[n]``. Since
    ``c[k]`` only reaches nodes at the end of a `k`-edge path, the contribution tables shrink quickly, which avoids
    shuffling the full rank table on every iteration.
    """
    if iterations < 1:
        raise ValueError("influence takes at least one iteration")
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, out_links, in_links)"
    )
    degrees = materialize(
        endpoints.groupBy("node").agg(*sum_columns("out_links", "in_links"))
    )
    source_weights = degrees.filter("out_links > 0").selectExpr(
        "node AS source", f"{damping}D / out_links AS share", "in_links > 0 AS relays"
    )

    base_rank = f"double(1 - {damping})"
    contribs = degrees.selectExpr("node", "in_links", f"{base_rank} AS influence")
    for batch in _propagate_weights(
        lookup_join(edges, source_weights, ["source"], rereadable=True), iterations
    ):
        contribs = contribs.union(
            batch.selectExpr(
                "source", "0L", f"amount * if(number = {iterations}, 1, {base_rank})"
            )
        )
    return contribs.groupBy("node").agg(*sum_columns("in_links", "influence"))
