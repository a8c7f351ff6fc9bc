"""Deterministic train/test splits, cross-validation folds and class balancing.

All sampling is based on a hash of the row's key. Results are therefore independent of row
order, partitioning and task retries, and duplicates of a flight never end up on both sides of
a split. No sort or shuffle is required.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.schema import FLIGHT_ID, TARGET

LABEL_COL = "label"
ROLE = "role"
TRAIN, TEST, DROPPED = "train", "test", "dropped"


def with_label(clean_df: DataFrame, target_col: str = TARGET) -> DataFrame:
    """Rename the target column of the cleaned flights to ``label``."""
    return clean_df.withColumnRenamed(target_col, LABEL_COL)


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the on-time (label 0) and delayed (label 1) classes."""

    on_time: int = 0
    delayed: int = 0

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "ClassCounts":
        """Count both classes in one pass."""
        return cls(*labelled_df.agg(*cls.aggregates()).first())

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the expressions that count each class, in field order."""
        return [F.count_if(F.col(LABEL_COL) == label) for label in (0, 1)]

    def __add__(self, other: "ClassCounts") -> "ClassCounts":
        return ClassCounts(self.on_time + other.on_time, self.delayed + other.delayed)

    @property
    def total(self) -> int:
        """Total row count across both classes."""
        return self.on_time + self.delayed

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.on_time > 0 and self.delayed > 0

    @property
    def keep_ratio(self) -> float:
        """Fraction of on-time rows to sample to match the delayed count, capped at 1."""
        return min(1.0, self.delayed / max(1, self.on_time))

    @property
    def expected_balanced(self) -> int:
        """Expected row count after undersampling."""
        return self.delayed + min(self.on_time, self.delayed)


@dataclass(frozen=True)
class Sampler:
    """Hash-based sampler for rows with a key and a ``label``."""

    test_share: float = 0.2
    seed: int = 42
    key: str = FLIGHT_ID

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"the test share must lie between 0 and 1, not at {self.test_share}"
            )

    def is_test(self) -> Column:
        """Return a predicate that selects the test set."""
        return self.draw(TEST) < self.test_share

    def fold(self, num_folds: int) -> Column:
        """Return the row's 1-based fold number."""
        return (self.draw("fold") * num_folds).cast("int") + 1

    def survives_balancing(self, counts: ClassCounts) -> Column:
        """Return a predicate that keeps all delayed rows and about as many on-time rows."""
        return (F.col(LABEL_COL) == 1) | (self.draw("balance") < counts.keep_ratio)

    def training_counts(self, labelled_df: DataFrame) -> ClassCounts:
        """Count the rows of each class in the training set."""
        return ClassCounts.of(labelled_df.filter(~self.is_test()))

    def role(self, train_counts: ClassCounts | None = None) -> Column:
        """Assign ``test`` or ``train``; with ``train_counts``, excess on-time rows are ``dropped``."""
        test_branch = F.when(self.is_test(), TEST)
        if train_counts is None:
            return test_branch.otherwise(TRAIN)
        return test_branch.when(self.survives_balancing(train_counts), TRAIN).otherwise(
            DROPPED
        )

    def undersample(self, labelled_df: DataFrame) -> DataFrame:
        """Undersample on-time rows across the whole input and add each class's ``keep_ratio``."""
        counts = ClassCounts.of(labelled_df)
        keep_ratio = F.when(F.col(LABEL_COL) == 1, 1.0).otherwise(counts.keep_ratio)
        return labelled_df.filter(self.survives_balancing(counts)).withColumn(
            "keep_ratio", keep_ratio
        )

    def split_sizes(self, labelled_df: DataFrame) -> DataFrame:
        """Return one row of test and training class counts, plus the balanced training size."""
        train_counts = self.training_counts(labelled_df)
        role = F.col(ROLE)
        is_delayed = F.col(LABEL_COL) == 1
        return labelled_df.withColumn(ROLE, self.role(train_counts)).agg(
            F.count("*").alias("clean_rows"),
            F.count_if(is_delayed).alias("clean_delayed"),
            F.count_if(role == TEST).alias("test_rows"),
            F.count_if((role == TEST) & is_delayed).alias("test_delayed"),
            F.lit(train_counts.on_time).cast("bigint").alias("train_on_time"),
            F.lit(train_counts.delayed).cast("bigint").alias("train_delayed"),
            F.lit(train_counts.keep_ratio).alias("keep_ratio"),
            F.count_if(role == TRAIN).alias("balanced_rows"),
        )

    def draw(self, namespace: str) -> Column:
        """Hash each key to a uniform value in [0, 1). Different namespaces are independent."""
        key_hash = F.xxhash64(F.lit(self.seed), F.lit(namespace), self.key)
        return F.shiftrightunsigned(key_hash, 11) / float(2**53)


DEFAULT_SAMPLER = Sampler()
