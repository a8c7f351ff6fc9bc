"""Test graph metrics against exact solutions on a graph with a hub, chains, cycles and sinks."""

import random
from statistics import fmean

import numpy as np
import pytest

from latebird.operators import network
from latebird.operators.network import Network
from latebird.queries import network as jobs
from tests.made_up import flight, raw_table
from tests.support import assert_same_rows, index_by_key, write_input_tables, table

SCHEMA = "origin string, dest string"


def _flights() -> list[tuple[str, str]]:
    rng = random.Random(13)
    spokes = [f"S{i}" for i in range(70)]
    return [
        *[("HUB", spoke) for spoke in spokes],
        *[
            (rng.choice(spokes[:50]), rng.choice(["HUB", "HUB", *spokes[:9]]))
            for _ in range(300)
        ],
        *[(f"C{i + 1:02}", f"C{i:02}") for i in range(14)],
        *[
            ("ping", "pong"),
            ("pong", "ping"),
            ("Ping ", "ping"),
            ("self", "self"),
            ("HUB", "HUB"),
        ],
    ]


FLIGHTS = _flights()
AIRPORTS = sorted({airport for route in FLIGHTS for airport in route})


def shortest_path_lengths(start: str, edges: set[tuple[str, str]]) -> dict[str, int]:
    hops, queue = {start: 0}, [start]
    for airport in queue:
        for neighbour in {
            dest for origin, dest in edges if origin == airport
        } - hops.keys():
            hops[neighbour] = hops[airport] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    flights = [
        flight(origin=origin, dest=dest) for origin, dest in [*FLIGHTS, (None, "HUB")]
    ]
    cancelled_flight = flight(origin="HUB", dest="self", cancelled=1.0)
    raw_df = raw_table(spark, [*flights, cancelled_flight])
    return write_input_tables(tmp_path_factory.mktemp("tables"), flights_raw=raw_df)


@pytest.fixture(params=["in one task", "in many"])
def any_size(request, monkeypatch):
    if request.param == "in many":
        monkeypatch.setattr(network, "_LINKS_PER_TASK", 50)
        monkeypatch.setattr(network, "_AIRPORTS_PER_NUMBERING_GROUP", 30)


@pytest.mark.usefixtures("any_size")
def test_pagerank_matches_exact_solution_within_tolerance(spark, data_dir):
    n = len(AIRPORTS)
    adjacency = np.zeros((n, n))
    for origin, dest in FLIGHTS:
        adjacency[AIRPORTS.index(origin), AIRPORTS.index(dest)] += 1
    departures = adjacency.sum(axis=1, keepdims=True)
    transitions = np.divide(
        adjacency, departures, out=np.full_like(adjacency, 1 / n), where=departures > 0
    )
    expected = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))

    ranks = index_by_key(jobs.airport_pagerank(spark, data_dir), "airport")
    actual = np.array([ranks[airport][1:] for airport in AIRPORTS])
    np.testing.assert_array_equal(
        actual[:, :2].T, [adjacency.sum(axis=1), adjacency.sum(axis=0)]
    )
    np.testing.assert_allclose(actual[:, 2], expected, rtol=0.001)
    assert actual[:, 2].sum() == pytest.approx(1)


@pytest.mark.usefixtures("either_join")
def test_connected_components_span_long_chains(spark, data_dir):
    edges = {*FLIGHTS, *[route[::-1] for route in FLIGHTS]}
    distances = {airport: shortest_path_lengths(airport, edges) for airport in AIRPORTS}
    expected = [
        (a, min(hops), len(hops), [*hops.values()].count(1))
        for a, hops in distances.items()
    ]
    assert_same_rows(jobs.airport_components(spark, data_dir).collect(), expected)


@pytest.mark.usefixtures("any_size")
def test_reachability_matches_bfs_from_every_airport(spark, data_dir):
    def build_expected_row(airport):
        hops = [
            count
            for count in shortest_path_lengths(airport, set(FLIGHTS)).values()
            if count
        ]
        hop_stats = (max(hops), fmean(hops)) if hops else (None, None)
        return airport, len(hops), hops.count(1), *hop_stats

    assert_same_rows(
        jobs.airport_reach(spark, data_dir).collect(), map(build_expected_row, AIRPORTS)
    )


@pytest.mark.parametrize(
    "measure", [network.pagerank, network.components, network.reach]
)
def test_flights_with_null_endpoint_add_no_airports(spark, measure):
    assert measure(Network.of(table(spark, SCHEMA, [(None, "HUB")]))).collect() == []
