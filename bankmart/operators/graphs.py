"""Graph algorithms over edge lists with the columns ``source`` and ``target``.

High-degree nodes are expected: neighbours are always aggregated, never collected into a list, and joins on
a node handle skew. Each iteration is checkpointed to shared storage, so losing an executor recomputes only
one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, cycle, repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, min_by

from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.sizes import (
    fits_broadcast,
    materialize_for_size_estimate,
    estimate_partition_count,
)
from bankmart.sources.scratch import ScratchFolder, materialize, scratch_scope

EDGES_PER_LANE = 10_000
# Paths in a payment network are short, so most searches converge before shortcuts are worth building.
STEPS_BEFORE_SHORTCUTS = 20


class _IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, deleting each checkpoint once the next is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: ScratchFolder | None = None

    def advance(
        self, step: Callable[[], DataFrame], measure: Column
    ) -> tuple[DataFrame, float]:
        """Checkpoint the result of ``step`` and return it with the ``measure`` aggregate (0 if null).

        Any scratch space used by the step itself is released immediately.
        """
        folder = ScratchFolder(self._spark)
        with scratch_scope(self._spark):
            checkpoint_df, metrics = folder.store_observed(step(), measure=measure)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpoint_df, metrics["measure"] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a long chain converges in logarithmically many steps.
    """

    def get_min_neighbours(links: DataFrame, key: str) -> DataFrame:
        return links.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))

    def large_star(links: DataFrame) -> DataFrame:
        joined = skew_lookup_join(links, get_min_neighbours(links, "low"), ["low"])
        return joined.selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )

    def small_star(links: DataFrame) -> DataFrame:
        joined = skew_lookup_join(links, get_min_neighbours(links, "high"), ["high"])
        relinked = joined.selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "low <> lowest AS moved",
        )
        return relinked.groupBy("high", "low").agg(bool_or("moved").alias("moved"))

    checkpointer = _IterationCheckpointer(edges.sparkSession)
    links = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    ).filter("high > low")
    links, _ = checkpointer.advance(links.distinct, count("*"))
    steps = cycle([large_star, small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        links, num_changed = checkpointer.advance(
            partial(next(steps), links.select("high", "low")), count_if("moved")
        )
        unchanged_steps = 0 if num_changed else unchanged_steps + 1
    roots = links.select("low").distinct().selectExpr("low AS node", "low AS component")
    return links.selectExpr("high AS node", "low AS component").unionByName(roots)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``. Duplicate edges add weight; self-loops add only the node.

    Dangling nodes (no outgoing weight) distribute their score uniformly. The weighted edges are partitioned
    once, salting those of high-degree nodes, so that each iteration shuffles only scores.
    """
    spark = edges.sparkSession
    with ScratchFolder(spark) as scratch:
        weights = scratch.store(
            edges.groupBy("source", "target").agg(
                expr("count_if(source <> target) AS weight")
            )
        )
        endpoints = weights.selectExpr(
            "stack(2, source, weight, target, 0L) AS (node, weight)"
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"),
            expr(f"ceil(count_if(weight > 0) / {EDGES_PER_LANE}) AS lanes"),
        )
        nodes, metrics = scratch.store_observed(degrees, nodes=count("*"))
        num_nodes = max(metrics["nodes"], 1)
        links = (
            skew_lookup_join(
                weights.filter("weight > 0"),
                nodes.withColumnRenamed("node", "source"),
                ["source"],
                "inner",
            )
            .selectExpr(
                "source",
                "pmod(xxhash64(target), lanes) AS lane",
                "target",
                "weight / out_weight AS share",
            )
            .repartition(estimate_partition_count(weights), "source", "lane")
            .sortWithinPartitions("source", "lane")
            .persist()
        )
        checkpointer = _IterationCheckpointer(edges.sparkSession)
        dangling_mass_expr = expr("sum(IF(lanes = 0, score, 0))")
        init_scores = partial(
            nodes.select, "node", "lanes", lit(1 / num_nodes).alias("score")
        )
        scores, dangling_mass = checkpointer.advance(init_scores, dangling_mass_expr)
        try:
            for _ in range(iterations):
                base = (1 - damping + damping * dangling_mass) / num_nodes
                scores, dangling_mass = checkpointer.advance(
                    partial(_propagate_scores, scores, links, damping, base),
                    dangling_mass_expr,
                )
        finally:
            links.unpersist()
    return scores.select("node", "score")


def _propagate_scores(
    scores: DataFrame, links: DataFrame, damping: float, base: float
) -> DataFrame:
    """Run one PageRank iteration: each node's new score is ``base`` plus its damped incoming contributions."""
    sources = scores.filter("lanes > 0").selectExpr(
        "node AS source", "explode(sequence(0L, lanes - 1)) lane", "score"
    )
    contributions = links.join(sources, ["source", "lane"]).selectExpr(
        "target AS node", "0L AS lanes", "score * share AS score"
    )
    return (
        scores.selectExpr("node", "lanes", "0D AS score")
        .unionByName(contributions)
        .groupBy("node")
        .agg(
            F.max("lanes").alias("lanes"),
            (F.sum("score") * damping + base).alias("score"),
        )
    )


def compute_earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the earliest ``time`` at which each ``node`` is reachable from ``origins`` (``node``, ``time``).

    An edge can be traversed only if its source was reached by the edge's ``time``. Each iteration relaxes
    only the edges of nodes whose arrival time improved, until none does. If convergence is slow, shortcuts
    of doubling length are added (path doubling), so that a chain does not need one iteration per edge.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.store(
            edges.filter("source <> target")
            .select("source", "target", "time")
            .distinct()
        )
        shortcuts = chain(
            repeat(None, STEPS_BEFORE_SHORTCUTS), _generate_shortcuts(edges)
        )
        checkpointer = _IterationCheckpointer(edges.sparkSession)
        improved_count_expr = count_if("improved")
        initial_arrivals = origins.groupBy("node").agg(
            F.min("time").alias("time"), lit(True).alias("improved")
        )
        reached, frontier_size = checkpointer.advance(
            lambda: initial_arrivals, improved_count_expr
        )
        while frontier_size:
            reached, frontier_size = checkpointer.advance(
                partial(_relax_edges, reached, edges, next(shortcuts)),
                improved_count_expr,
            )
    return reached.select("node", "time")


def _relax_edges(
    reached: DataFrame, edges: DataFrame, shortcuts: DataFrame | None
) -> DataFrame:
    candidates = _get_route_arrivals(
        edges.withColumn("departure", col("time")), reached.filter("improved")
    )
    if shortcuts is not None:
        candidates = candidates.union(_get_route_arrivals(shortcuts, reached))
    return (
        reached.selectExpr("node", "time", "time AS known")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("time").alias("time"),
            expr("min(time) IS DISTINCT FROM min(known) AS improved"),
        )
    )


def _get_route_arrivals(routes: DataFrame, reached: DataFrame) -> DataFrame:
    """Return the target node and arrival time of each route whose source is reached by its ``departure``."""
    sources = materialize_for_size_estimate(
        reached.selectExpr("node AS source", "time AS since")
    )
    feasible_routes = skew_lookup_join(
        routes, sources, ["source"], "semi", expr("departure >= since")
    )
    return feasible_routes.selectExpr("target AS node", "time")


def _generate_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield one route into each node: its earliest incoming edge, extended backwards to double in length each step."""
    earliest_edges = edges.groupBy("target").agg(
        F.min("time").alias("time"), min_by("source", "time").alias("source")
    )
    checkpointer = _IterationCheckpointer(edges.sparkSession)
    step = partial(earliest_edges.withColumn, "departure", col("time"))
    while True:
        routes, _ = checkpointer.advance(step, count("*"))
        yield routes
        step = partial(_double_routes, routes)


def _double_routes(routes: DataFrame) -> DataFrame:
    predecessors = routes.selectExpr(
        "target AS source", "struct(source, departure, time) AS feeder"
    )
    extended = skew_lookup_join(
        routes, predecessors, ["source"], "inner", expr("feeder.time <= departure")
    )
    return extended.select("target", "time", "feeder.source", "feeder.departure")


def find_directed_triangles(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each cycle a -> b -> c -> a once per ``group_keys`` group, with its edge count as ``weight``.

    Each cycle is enumerated from its lowest-degree node, pairing only higher-degree neighbours
    (Suri and Vassilvitskii, 2011). A node has at most sqrt(2 * edge count) such neighbours, which avoids
    generating all neighbour pairs of a high-degree node.
    """
    links = materialize(
        edges.filter("source <> target")
        .groupBy(*group_keys, "source", "target")
        .agg(count("*").alias("weight"))
    )
    degrees = materialize(
        links.selectExpr(
            *group_keys, "stack(2, source, true, target, false) AS (node, sends)"
        )
        .groupBy(*group_keys, "node")
        .agg(
            count("*").alias("degree"),
            expr("bool_or(sends) AND NOT bool_and(sends) AS relays"),
        )
        .filter("relays")
        .drop("relays")
    )
    ranked = links
    for endpoint in ("source", "target"):
        endpoint_degrees = degrees.withColumnsRenamed(
            {"node": endpoint, "degree": f"{endpoint}_degree"}
        )
        ranked = skew_lookup_join(
            ranked, endpoint_degrees, [*group_keys, endpoint], "inner", key_source=links
        )
    orientation_expr = "source_degree < target_degree OR (source_degree = target_degree AND source < target) AS upward"
    ranked = materialize(ranked.selectExpr(*links.columns, orientation_expr))

    ab_edges = ranked.filter("upward").selectExpr(
        *group_keys, "source AS a", "target AS b", "weight AS ab"
    )
    ca_edges = ranked.filter("NOT upward").selectExpr(
        *group_keys, "source AS c", "target AS a", "weight AS ca"
    )
    bc_edges = ranked.selectExpr(
        *group_keys, "source AS b", "target AS c", "weight AS bc"
    )
    paths = ab_edges.join(ca_edges, [*group_keys, "a"]).filter("b <> c")
    if not fits_broadcast(bc_edges):
        # The paths are the most expensive step, and a non-broadcast join reads them twice (once to find hot keys).
        paths = materialize(paths)
    cycles = skew_lookup_join(paths, bc_edges, [*group_keys, "b", "c"], "inner")
    return cycles.selectExpr(*group_keys, "a", "b", "c", "ab + bc + ca AS weight")
