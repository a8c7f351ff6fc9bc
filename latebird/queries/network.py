"""Graph queries over the airport network built from clean flights."""

from pyspark.sql import DataFrame, SparkSession

from latebird.operators import network
from latebird.operators.network import Network
from latebird.queries.cleaning import WITH_CLEAN_SQL, read_clean

_WITH_ROUTES_SQL = f"""
{WITH_CLEAN_SQL},
routes AS (SELECT DISTINCT origin, dest FROM clean),
airports AS (SELECT DISTINCT unnest([origin, dest]) AS airport FROM routes)
"""


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the flight network to within 0.1%."""
    return network.pagerank(Network.of(read_clean(spark, data_dir)))


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into the connected components of the flight network."""
    return network.components(Network.of(read_clean(spark, data_dir)))


AIRPORT_COMPONENTS_SQL = f"""
{_WITH_ROUTES_SQL},
links AS (SELECT DISTINCT unnest([origin, dest]) AS a, unnest([dest, origin]) AS b FROM routes),
joined(airport, other) AS (
    SELECT airport, airport FROM airports
    UNION SELECT airport, b FROM joined JOIN links ON other = a)
SELECT airport, min(other) AS component, count(*) AS component_airports,
    (SELECT count(*) FROM links WHERE a = airport AND b <> airport) AS neighbours
FROM joined GROUP BY airport
"""


def airport_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airports reachable from each airport and the number of legs required."""
    return network.reach(Network.of(read_clean(spark, data_dir)))
