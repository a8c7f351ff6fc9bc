"""Column names and types for airline on-time records."""

from collections.abc import Mapping

FLIGHT_ID = "flight_id"
TARGET = "arrdel15"
CARRIER = "reporting_airline"

# The columns of a monthly on-time export, in file order, with the types of the raw table.
_SOURCE_LAYOUT = """
    year int, quarter int, month int, dayofmonth int, dayofweek int, flightdate date,
    reporting_airline string, dot_id_reporting_airline bigint,
    iata_code_reporting_airline string, tail_number string, flight_number_reporting_airline int,
    originairportid bigint, originairportseqid bigint, origincitymarketid bigint, origin string,
    origincityname string, originstate string, originstatefips int, originstatename string,
    originwac int,
    destairportid bigint, destairportseqid bigint, destcitymarketid bigint, dest string,
    destcityname string, deststate string, deststatefips int, deststatename string, destwac int,
    crsdeptime int, deptime int, depdelay double, depdelayminutes double, depdel15 double,
    departuredelaygroups int, deptimeblk string,
    taxiout double, wheelsoff int, wheelson int, taxiin double,
    crsarrtime int, arrtime int, arrdelay double, arrdelayminutes double, arrdel15 double,
    arrivaldelaygroups int, arrtimeblk string,
    cancelled double, cancellationcode string, diverted double,
    crselapsedtime double, actualelapsedtime double, airtime double, flights double,
    distance double, distancegroup int,
    carrierdelay double, weatherdelay double, nasdelay double, securitydelay double,
    lateaircraftdelay double,
    firstdeptime int, totaladdgtime double, longestaddgtime double,
    divairportlandings int, divreacheddest double, divactualelapsedtime double,
    divarrdelay double, divdistance double,
    div1airport string, div1airportid bigint, div1airportseqid bigint, div1wheelson int,
    div1totalgtime double, div1longestgtime double, div1wheelsoff int, div1tailnum string,
    div2airport string, div2airportid bigint, div2airportseqid bigint, div2wheelson int,
    div2totalgtime double, div2longestgtime double, div2wheelsoff int, div2tailnum string,
    div3airport string, div3airportid bigint, div3airportseqid bigint, div3wheelson int,
    div3totalgtime double, div3longestgtime double, div3wheelsoff string, div3tailnum string,
    div4airport string, div4airportid string, div4airportseqid string, div4wheelson string,
    div4totalgtime string, div4longestgtime string, div4wheelsoff string, div4tailnum string,
    div5airport string, div5airportid string, div5airportseqid string, div5wheelson string,
    div5totalgtime string, div5longestgtime string, div5wheelsoff string, div5tailnum string
"""
SOURCE_COLUMNS: dict[str, str] = dict(
    field.split() for field in _SOURCE_LAYOUT.split(",")
)


def source_columns(*names: str) -> dict[str, str]:
    """Return a name-to-type mapping for the given source columns, preserving their order."""
    return {name: SOURCE_COLUMNS[name] for name in names}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# Columns known before departure, which can be used as features without target leakage.
SCHEDULE_COLUMNS = source_columns(
    "year",
    "quarter",
    "month",
    "dayofmonth",
    "dayofweek",
    "reporting_airline",
    "origin",
    "dest",
    "crsdeptime",
    "crsarrtime",
    "crselapsedtime",
    "distance",
    "distancegroup",
)

# Columns included in the null counts for every loaded table.
KEY_COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "dayofweek",
    "arrdel15",
    "depdel15",
    "arrdelay",
    "depdelay",
    "distance",
    "airtime",
    "actualelapsedtime",
    "cancelled",
    "diverted",
)

# Source columns required by profiling, cleaning and the models.
ESSENTIAL_COLUMNS = source_columns("flightdate", *SCHEDULE_COLUMNS, *KEY_COLUMNS)

# Maps current column names to their names in older exports.
LEGACY_COLUMN_NAMES = {"reporting_airline": "uniquecarrier"}
