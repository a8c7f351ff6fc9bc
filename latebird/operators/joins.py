"""Joins between a large fact table and a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from latebird.functions.arithmetic import all_of
from latebird.operators.salting import SALT_COL, Salter
from latebird.sources.workspace import checkpoint

BROADCAST_BYTES_CONF_KEY = "spark.latebird.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_HASH_ENTRY_BYTES = 24


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with few rows per join key.

    It is broadcast if its estimated size is within the threshold. Otherwise both sides are
    shuffled, and hot keys on the fact side are salted to avoid skewed tasks.
    """

    rows: DataFrame
    row_count: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and compare its estimated size to the session's broadcast threshold."""
        threshold = int(
            df.sparkSession.conf.get(
                BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        lookup_df = checkpoint(df)
        row_bytes = _HASH_ENTRY_BYTES + _variable_length_bytes(
            F.struct("*"), lookup_df.schema
        )
        row_count, total_bytes = lookup_df.agg(F.count("*"), F.sum(row_bytes)).first()
        return cls(lookup_df, row_count, (total_bytes or 0) <= threshold)

    @property
    def hinted(self) -> DataFrame:
        """The lookup with a broadcast or sort-merge hint, for joining to a table without skew."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def attach(
        self,
        fact_df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``fact_df`` (left side) to the lookup on ``join_keys`` and an optional condition."""
        lookup_df = self.hinted
        if not self.is_small:
            salter = Salter.of(fact_df.select(*join_keys))
            fact_df = salter.spread(fact_df, join_keys)
            lookup_df = salter.replicate(self.rows, join_keys).hint("merge")
            join_keys = [*join_keys, SALT_COL]

        right_keys = {key: f"_right_{key}" for key in join_keys}
        predicates = [F.col(left) == F.col(right) for left, right in right_keys.items()]
        if condition is not None:
            predicates.append(condition)
        joined_df = fact_df.join(
            lookup_df.withColumnsRenamed(right_keys), all_of(predicates), how
        )
        return joined_df.drop(SALT_COL, *right_keys.values())


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed 8-byte slot in the row."""
    if isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(data_type, StructType):
        field_sizes = [
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
        size = sum(field_sizes, F.lit(8 * (1 + len(field_sizes))))
    elif isinstance(data_type, ArrayType):
        element_sizes = F.transform(
            value, lambda x: _variable_length_bytes(x, data_type.elementType)
        )
        size = F.aggregate(element_sizes, F.lit(16), lambda acc, x: acc + 8 + x)
    elif isinstance(data_type, AtomicType):
        return F.lit(0)
    else:
        size = F.octet_length(value.cast("string"))
    return F.coalesce(size, F.lit(0))
