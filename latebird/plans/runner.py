"""Run pipeline stages in order and resume interrupted runs.

Each call is a numbered attempt. A stage is marked unfinished before it modifies its outputs and
finished only after all of them are written, so a later attempt can determine which outputs are
valid from storage alone.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from latebird.plans import stages
from latebird.plans.report import write_report
from latebird.plans.run import Run
from latebird.sources import files

STAGES = {
    "ingest": stages.ingest,
    "clean": stages.clean,
    "features": stages.features,
    "train": stages.train,
    "evaluate": stages.evaluate,
    "report": write_report,
}

# The settings each stage depends on directly.
_SETTINGS_BY_STAGE = {
    "ingest": ("any_layout",),
    "clean": ("cleaning",),
    "features": ("features",),
    "train": ("sampler", "models"),
}


@dataclass(frozen=True)
class StageStatus:
    """A stage's latest attempt (0 if never started), completion flag and serialized settings."""

    attempt: int = 0
    finished: bool = False
    settings: str = ""


def read_stage_status(run: Run, stage: str) -> StageStatus:
    """Read a stage's status from the run's storage."""
    return StageStatus(**files.read_json(run.spark, _status_path(run, stage)))


def run_stages(
    run: Run, selected_stages: Collection[str] = tuple(STAGES), resume: bool = False
) -> list[str]:
    """Run the selected stages in order, failing fast, and return the names of those executed.

    With ``resume``, a stage is skipped if it finished with the same settings and no upstream
    stage has started since.
    """
    if unknown := set(selected_stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    statuses = {stage: read_stage_status(run, stage) for stage in STAGES}
    attempt = max(status.attempt for status in statuses.values()) + 1

    executed_stages, upstream_statuses = [], {}
    for stage, status in statuses.items():
        is_up_to_date = (
            status.finished
            and status.settings == _serialize_stage_settings(run, stage)
            and all(
                upstream.attempt <= status.attempt
                for upstream in upstream_statuses.values()
            )
        )
        if stage in selected_stages and not (resume and is_up_to_date):
            if unfinished := [
                name
                for name, s in upstream_statuses.items()
                if s.attempt and not s.finished
            ]:
                raise RuntimeError(
                    f"cannot run {stage}: {unfinished[0]} was left unfinished"
                )
            status = _run_stage(run, stage, attempt)
            executed_stages.append(stage)
        upstream_statuses[stage] = status
    return executed_stages


def _run_stage(run: Run, stage: str, attempt: int) -> StageStatus:
    _record(run, stage, StageStatus(attempt))
    with run.logging_to(f"{stage}-attempt-{attempt}"):
        run.log.info("%s started", stage)
        try:
            STAGES[stage](run)
        except Exception:
            run.log.exception("%s failed", stage)
            raise
        run.log.info("%s finished", stage)
    return _record(
        run, stage, StageStatus(attempt, True, _serialize_stage_settings(run, stage))
    )


def _serialize_stage_settings(run: Run, stage: str) -> str:
    return repr(
        [getattr(run.settings, name) for name in _SETTINGS_BY_STAGE.get(stage, ())]
    )


def _record(run: Run, stage: str, status: StageStatus) -> StageStatus:
    files.write_json(run.spark, _status_path(run, stage), asdict(status))
    return status


def _status_path(run: Run, stage: str) -> str:
    return run.output_path("status", f"{stage}.json")
