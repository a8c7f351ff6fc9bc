"""Key salting to distribute skewed keys across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from latebird.session import get_shuffle_parallelism
from latebird.sources.workspace import checkpoint

SALT_COL = "_salt"

_SAMPLE_FRACTION = 0.01
_KEY_HASH_COL = "_key_hash"
_SALT_COUNT_COL = "_salt_count"


@dataclass(frozen=True)
class Salter:
    """Salts hot keys, splitting any that exceed half an average partition down to that size.

    There are at most two hot keys per partition, so ``frequent`` is always small enough to
    broadcast. It is estimated from a sample, which affects load balancing but never the result.
    """

    frequent: DataFrame
    key_types: Sequence[DataType]

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Salter":
        """Detect hot keys in a DataFrame of key columns only. Null is treated as a regular key."""
        sample_df = keys_df.sample(_SAMPLE_FRACTION, seed=0)
        counts_df = sample_df.groupBy(
            F.xxhash64(*keys_df.columns).alias(_KEY_HASH_COL)
        ).count()
        rows_per_salt = counts_df.agg(F.sum("count")).scalar() / (
            2 * get_shuffle_parallelism(keys_df.sparkSession)
        )
        salt_count = (
            F.ceil(F.col("count") / rows_per_salt).cast("int").alias(_SALT_COUNT_COL)
        )
        hot_keys_df = counts_df.select(_KEY_HASH_COL, salt_count).filter(
            F.col(_SALT_COUNT_COL) > 1
        )
        return cls(
            checkpoint(hot_keys_df),
            [field.dataType for field in keys_df.schema.toNullable()],
        )

    def spread(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is derived from the input partition id, so it distributes even identical rows and
        is deterministic across task retries.
        """
        return self._with_salt(df, keys, F.spark_partition_id() % _salt_count())

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt of its key, so it joins to all matching salted rows."""
        return self._with_salt(
            df, keys, F.explode(F.sequence(F.lit(0), _salt_count() - 1))
        )

    def _with_salt(self, df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
        typed_keys = [
            F.col(key).try_cast(data_type)
            for key, data_type in zip(keys, self.key_types, strict=True)
        ]
        join_condition = F.xxhash64(*typed_keys) == F.col(_KEY_HASH_COL)
        joined_df = df.join(F.broadcast(self.frequent), join_condition, "left")
        return joined_df.withColumn(SALT_COL, salt).drop(_KEY_HASH_COL, _SALT_COUNT_COL)


def _salt_count() -> Column:
    return F.coalesce(_SALT_COUNT_COL, F.lit(1))
