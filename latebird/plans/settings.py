"""Per-run overrides of the default pipeline configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator

from latebird.ml import classifiers
from latebird.ml.features import DEFAULT_SPEC, FeatureSpec
from latebird.operators.cleaning import DEFAULT_POLICY, CleaningPolicy
from latebird.operators.sampling import DEFAULT_SAMPLER, Sampler


@dataclass(frozen=True)
class Settings:
    """Configuration for all pipeline stages.

    With ``any_layout``, files are parsed by column name instead of being rejected for an
    unexpected header. ``models`` maps standard model names to MLlib parameter overrides.
    ``fit_partitions`` is the training partition count, defaulting to the shuffle partition count.
    """

    any_layout: bool = False
    cleaning: CleaningPolicy = DEFAULT_POLICY
    features: FeatureSpec = DEFAULT_SPEC
    sampler: Sampler = DEFAULT_SAMPLER
    models: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    fit_partitions: int | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.models) - set(classifiers.STANDARD_MODELS):
            supported = list(classifiers.STANDARD_MODELS)
            raise ValueError(
                f"unknown models {sorted(unknown)}; choose from {supported}"
            )

    def estimator(self, name: str) -> Estimator:
        """Create the estimator for a standard model with this run's parameter overrides."""
        return classifiers.estimator(name, **self.models.get(name, {}))
