"""Graph algorithms on the airport network: PageRank, connected components and reachability.

Flights are aggregated into routes in one pass, so iterations process only routes and airports.
Each algorithm runs until convergence and periodically checkpoints to shared storage.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.operators.joins import Lookup
from latebird.sources.workspace import checkpoint

_LINKS_PER_TASK = 200_000
_STEPS_PER_CHECKPOINT = 6
_MAX_EXTRAPOLATIONS = 8
_AIRPORTS_PER_NUMBERING_GROUP = 4096


@dataclass(frozen=True)
class Network:
    """A directed route graph whose edges have ``origin``, ``dest`` and a ``flights`` count."""

    routes: DataFrame

    @classmethod
    def of(cls, flights: DataFrame) -> "Network":
        """Build the graph by counting flights per route, ignoring those with a null airport."""
        valid = flights.filter("origin IS NOT NULL AND dest IS NOT NULL")
        return cls(
            checkpoint(
                valid.groupBy("origin", "dest").agg(F.count("*").alias("flights"))
            )
        )

    def airports(self) -> DataFrame:
        """Return each ``airport`` with its total ``departures`` and ``arrivals``."""
        stack_expr = "stack(2, origin, flights, 0L, dest, 0L, flights) AS (airport, departures, arrivals)"
        totals = [F.sum(name).alias(name) for name in ("departures", "arrivals")]
        return self.routes.selectExpr(stack_expr).groupBy("airport").agg(*totals)


def pagerank(
    network: Network, damping: float = 0.85, relative_error: float = 0.001
) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by flight count.

    Ranks are proportional to the solution of ``x = (1 - damping) + damping * inflow(x)``, which
    needs no special handling of dangling nodes (airports without departures). If another iteration
    changes no value by more than ``t * (1 - damping)``, every value is within a factor ``1 +/- t``
    of that solution, so the same relative error bound holds for small and large airports.
    """
    airports = network.airports()
    departures = airports.selectExpr("airport AS origin", "departures")
    weighted_edges = network.routes.join(departures, "origin").select(
        "origin",
        "dest",
        (damping * F.col("flights") / F.col("departures")).alias("weight"),
    )
    edges = _with_self_loops(weighted_edges, airports)
    tolerance = (1 - damping) * relative_error / (2 + relative_error)
    rank_cols = [f"rank_{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]

    ranks = _size_partitions(
        airports.select("airport", F.lit(1.0).alias(rank_cols[0])), edges.row_count
    )
    for cycle in count():
        for step in range(1, len(rank_cols)):
            new_rank = F.expr(
                f"{1 - damping!r}D + coalesce(sum(weight * {rank_cols[step - 1]}), 0)"
            )
            ranks = (
                ranks.join(edges.hinted, F.expr("airport = origin"))
                .groupBy(F.expr("dest AS airport"))
                .agg(
                    *[_self_loop_value(name).alias(name) for name in rank_cols[:step]],
                    new_rank.alias(rank_cols[step]),
                )
            )
        ranks = _size_partitions(checkpoint(ranks), edges.row_count)
        max_residual, gram_matrix = _compute_residuals(ranks, rank_cols)
        if max_residual <= tolerance:
            break
        # Extrapolation is usually much faster, but only plain iteration is guaranteed to converge.
        initial_rank = (
            _extrapolate_ranks(rank_cols, gram_matrix)
            if cycle < _MAX_EXTRAPOLATIONS
            else F.col(rank_cols[-1])
        )
        ranks = ranks.select("airport", initial_rank.alias(rank_cols[0]))

    normalised_rank = F.col(rank_cols[-1]) / ranks.agg(F.sum(rank_cols[-1])).scalar()
    return airports.join(
        ranks.select("airport", normalised_rank.alias("pagerank")), "airport"
    )


def components(network: Network) -> DataFrame:
    """Compute each airport's weakly connected ``component``, component size and neighbour count.

    A component is identified by its smallest airport code. Each iteration contracts the graph by
    mapping every node to the node with the lowest hash among itself and its neighbours. This
    removes a constant fraction of the nodes even in a path graph, so the number of iterations
    grows with the logarithm of a component's size rather than with its diameter.
    """
    symmetric_edges = network.routes.selectExpr(
        "stack(2, origin, dest, dest, origin) AS (node, other)"
    )
    edges = checkpoint(symmetric_edges.filter("node <> other").distinct())
    degrees = edges.groupBy(F.expr("node AS airport")).agg(
        F.count("*").alias("neighbours")
    )
    members = network.airports().selectExpr("airport", "airport AS node")

    for seed in count():
        if not (edge_count := edges.count()):
            break
        edges = _size_partitions(edges, edge_count)
        leaders = Lookup.of(
            edges.selectExpr("node", "explode(array(node, other)) AS candidate")
            .groupBy("node")
            .agg(
                F.min_by("candidate", F.xxhash64(F.lit(str(seed)), "candidate")).alias(
                    "leader"
                )
            )
        )
        members = _relabel_nodes(members, leaders)
        # The edge set is symmetric, so it is safe to reverse it to relabel the other endpoint.
        reversed_edges = _relabel_nodes(edges, leaders).selectExpr(
            "other AS node", "node AS other"
        )
        edges = checkpoint(
            _relabel_nodes(reversed_edges, leaders).filter("node <> other").distinct()
        )

    members = checkpoint(members)
    component_sizes = members.groupBy("node").agg(
        F.min("airport").alias("component"), F.count("*").alias("component_airports")
    )
    return (
        Lookup.of(component_sizes)
        .attach(members, ["node"])
        .join(degrees, "airport", "left")
        .select("airport", "component", "component_airports", "neighbours")
        .fillna({"neighbours": 0})
    )


def reach(network: Network) -> DataFrame:
    """Count each airport's reachable and nonstop destinations, with the max and mean legs needed.

    Runs a breadth-first search from all airports at once. Each row stores 64 destinations in an
    integer bitset, so airport pairs are never materialised.
    """
    airports = network.airports().select("airport")
    edges = _with_self_loops(network.routes.select("origin", "dest"), airports)
    airport_count = airports.count()
    message_count = edges.row_count * (airport_count // 64 + 1)
    reached = _size_partitions(
        _assign_airport_bits(airports, airport_count), message_count
    ).selectExpr("*", "0 AS nonstop", "0 AS max_legs", "0L AS all_legs")

    for legs in count(1):
        # Only the frontier (rows that just gained destinations) propagates to other airports.
        join_condition = F.expr(f"airport = dest AND (is_own OR max_legs = {legs - 1})")
        state_cols = [
            _self_loop_value(name).alias(name)
            for name in ("nonstop", "max_legs", "all_legs")
        ]
        new_dest_count = F.expr("bit_count(bit_or(bits))") - _self_loop_value(
            "bit_count(bits)"
        )
        reached = (
            reached.join(edges.hinted, join_condition)
            .groupBy(F.expr("origin AS airport"), "block")
            .agg(
                F.bit_or("bits").alias("bits"),
                new_dest_count.alias("gained"),
                *state_cols,
            )
            .selectExpr(
                "airport",
                "block",
                "bits",
                "gained AS nonstop" if legs == 1 else "nonstop",
                f"IF(gained > 0, {legs}, max_legs) AS max_legs",
                f"all_legs + gained * {legs}L AS all_legs",
            )
        )
        if legs % _STEPS_PER_CHECKPOINT == 0:
            reached = _size_partitions(checkpoint(reached), message_count)
            if reached.filter(F.col("max_legs") == legs).isEmpty():
                break

    reachable = F.sum(F.bit_count("bits")) - 1
    return reached.groupBy("airport").agg(
        reachable.alias("reachable"),
        F.sum("nonstop").alias("nonstop"),
        F.nullif(F.max("max_legs"), F.lit(0)).alias("max_legs"),
        F.try_divide(F.sum("all_legs"), reachable).alias("mean_legs"),
    )


def _size_partitions(rows: DataFrame, edge_count: int) -> DataFrame:
    """Coalesce partitions based on the edge count, so that a small graph needs no shuffle."""
    return rows.coalesce(edge_count // _LINKS_PER_TASK + 1)


def _with_self_loops(edges: DataFrame, airports: DataFrame) -> Lookup:
    """Add a self-loop to each airport to carry its state into the next iteration.

    Each iteration then reads the previous one once instead of twice, so several fit in one plan.
    """
    self_loops = airports.selectExpr(
        "airport AS origin", "airport AS dest", "true AS is_own"
    )
    route_edges = edges.withColumn("is_own", F.lit(False))
    return Lookup.of(route_edges.unionByName(self_loops, allowMissingColumns=True))


def _self_loop_value(value: str) -> Column:
    """Return an aggregate that selects ``value`` from the self-loop row, defaulting to 0."""
    return F.expr(f"coalesce(max({value}) FILTER (WHERE is_own), 0)")


def _compute_residuals(
    ranks: DataFrame, rank_cols: list[str]
) -> tuple[float, np.ndarray]:
    """Return the last iteration's max absolute residual and the Gram matrix of all residuals."""
    residuals = [
        f"({after} - {before})" for before, after in zip(rank_cols, rank_cols[1:])
    ]
    products = ", ".join(
        f"sum({left} * {right})" for left in residuals for right in residuals
    )
    max_residual, sums = ranks.selectExpr(
        f"max(abs({residuals[-1]}))", f"array({products})"
    ).first()
    return max_residual or 0.0, np.array(sums, dtype=float).reshape(len(residuals), -1)


def _extrapolate_ranks(rank_cols: list[str], gram_matrix: np.ndarray) -> Column:
    """Combine recent iterates to minimise the residual (reduced rank extrapolation)."""
    regularised = gram_matrix / np.trace(gram_matrix) + 1e-12 * np.eye(len(gram_matrix))
    weights = np.linalg.solve(regularised, np.ones(len(gram_matrix)))
    coeffs = (weights / weights.sum()).tolist()
    return F.expr(
        " + ".join(f"{coeff!r}D * {name}" for coeff, name in zip(coeffs, rank_cols[1:]))
    )


def _relabel_nodes(rows: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each ``node`` with its leader, if it has one."""
    joined_df = leaders.attach(rows, ["node"], "left")
    return joined_df.withColumn("node", F.coalesce("leader", "node")).drop("leader")


def _assign_airport_bits(airports: DataFrame, airport_count: int) -> DataFrame:
    """Assign each airport a bit in a ``block``. Numbering per hash bucket avoids a global sort."""
    num_buckets = airport_count // _AIRPORTS_PER_NUMBERING_GROUP + 1
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("part").orderBy("airport")) - 1
    )
    return (
        airports.withColumn("part", F.pmod(F.xxhash64("airport"), F.lit(num_buckets)))
        .withColumn("number", index_in_bucket)
        .selectExpr(
            "airport",
            f"number DIV 64 * {num_buckets} + part AS block",
            "shiftleft(1L, number % 64) AS bits",
        )
    )
