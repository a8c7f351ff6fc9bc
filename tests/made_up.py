"""Synthetic flights, revisions and CSV files for tests. Carriers and airports are fictional."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from latebird.plans.revising import REVISION_COLUMNS
from latebird.schema import ESSENTIAL_COLUMNS, FLIGHT_ID, SOURCE_COLUMNS, to_ddl
from tests.support import table

RAW_SCHEMA = to_ddl({FLIGHT_ID: "bigint", **ESSENTIAL_COLUMNS})
AIRPORTS = ("QAA", "QBB", "QCC", "QDD", "QEE")


def flight(flight_id: int = 1, on: date = date(2024, 3, 5), **changes: object) -> dict:
    """Build a valid, consistent, on-time flight record, overriding fields with ``changes``."""
    return {
        "flight_id": flight_id,
        "flightdate": on,
        "year": on.year,
        "quarter": (on.month + 2) // 3,
        "month": on.month,
        "dayofmonth": on.day,
        "dayofweek": on.isoweekday(),
        "reporting_airline": "Z1",
        "origin": "QAA",
        "dest": "QBB",
        "crsdeptime": 930,
        "crsarrtime": 1110,
        "crselapsedtime": 100.0,
        "distance": 600.0,
        "distancegroup": 3,
        "cancelled": 0.0,
        "diverted": 0.0,
        "depdelay": 0.0,
        "arrdelay": 0.0,
        "arrdel15": 0.0,
    } | changes


def make_learnable_flights(num_flights: int, seed: int = 1) -> list[dict]:
    """Generate a year of flights with higher delay rates in the evening and for carrier Z3."""
    rng = random.Random(seed)
    flights = []
    for flight_id in range(num_flights):
        hour = rng.randrange(5, 22)
        carrier = rng.choice(["Z1", "Z2", "Z3"])
        log_odds = -1.8 + 0.2 * (hour - 13) + 1.2 * (carrier == "Z3")
        is_late = rng.random() < 1 / (1 + math.exp(-log_odds))
        origin, dest = rng.sample(AIRPORTS, 2)
        miles = rng.randrange(100, 2400)
        flights.append(
            flight(
                flight_id,
                date(2023, 1, 1) + timedelta(rng.randrange(365)),
                reporting_airline=carrier,
                origin=origin,
                dest=dest,
                crsdeptime=100 * hour + rng.randrange(60),
                crsarrtime=100 * (hour + rng.randrange(1, 3)),
                crselapsedtime=float(rng.randrange(30, 60) + miles // 8),
                distance=float(miles),
                distancegroup=miles // 250 + 1,
                arrdelay=float(
                    15 + int(rng.expovariate(0.02)) if is_late else -rng.randrange(9)
                ),
                arrdel15=float(is_late),
            )
        )
    return flights


def raw_table(spark: SparkSession, flights: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the raw schema from flight records."""
    return table(spark, RAW_SCHEMA, flights)


def make_revision(
    revision_id: int, flight_id: int, day: int, **changes: object
) -> dict:
    """Build a flight revision filed on the given day of June 2024."""
    return flight(
        flight_id, revision_id=revision_id, filed_at=datetime(2024, 6, day), **changes
    )


def make_revisions_df(spark: SparkSession, revisions: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from revision records."""
    return table(spark, to_ddl(REVISION_COLUMNS), revisions)


def make_csv_line(
    record: Mapping[str, object], columns: Iterable[str] = SOURCE_COLUMNS
) -> str:
    """Format a record as a CSV export line, with quoted strings and a trailing comma."""

    def format_field(value: object) -> str:
        return (
            ""
            if value is None
            else f'"{value}"' if isinstance(value, str) else str(value)
        )

    return "".join(f"{format_field(record.get(name))}," for name in columns)


def make_csv_lines(
    flights: Iterable[Mapping], columns: Iterable[str] = SOURCE_COLUMNS
) -> list[str]:
    """Format flight records as CSV export lines, preceded by a header."""
    header = {name: name.title() for name in columns}
    return [make_csv_line(record, header) for record in (header, *flights)]


def write_landing_files(landing_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write files to a landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (landing_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return str(landing_dir)
