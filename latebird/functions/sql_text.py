"""Spark SQL fragments for building expressions over many columns as a single SQL string."""

FLOATING_TYPES = ("float", "double")

# Numbers with up to 308 digits before the decimal point never overflow a double.
_DECIMAL_PATTERN = r"\A *[+-]?0*[0-9]{1,308}(\.[0-9]+)? *\z"


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_missing(expr: str, data_type: str) -> str:
    """Build a predicate that matches null and, for floating-point types, NaN."""
    if data_type in FLOATING_TYPES:
        return f"({expr} IS NULL OR isnan({expr}))"
    return f"({expr} IS NULL)"


def parse_number(expr: str, data_type: str) -> str:
    """Build SQL that parses digits with an optional sign, fraction and surrounding spaces.

    Integer types truncate the fraction. Invalid input and values that overflow the type yield null.
    """
    number_expr = (
        expr if data_type in FLOATING_TYPES else f"substring_index({expr}, '.', 1)"
    )
    return f"IF({expr} RLIKE r'{_DECIMAL_PATTERN}', try_cast({number_expr} AS {data_type}), NULL)"
