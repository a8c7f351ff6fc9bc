"""Final pipeline stage: write a run's results as summary tables and a Markdown report."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Row

from latebird.ml.catalogue import describe_features
from latebird.operators import summaries
from latebird.operators.comparison import METRICS
from latebird.plans.run import IMPORTANCE_TABLE, Run, read_summaries
from latebird.plans.stages import FEATURE_NAMES
from latebird.session import run_concurrently
from latebird.sources import files, tables

PAGE = "report.md"

# Tables built from the run's summaries. Each has at most a few rows per model.
REPORT_TABLES = {
    "run_facts": summaries.run_facts,
    "training_times": summaries.training_times,
    "metric_table": summaries.metric_table,
    "confusion_cells": summaries.confusion_cells,
}

_FACT_LABELS = {
    "raw_rows": "Flights loaded",
    "raw_columns": "Columns loaded",
    "clean_rows": "Clean flights",
    "on_time": "On time",
    "delayed": "Delayed",
    "delayed_pct": "Delayed, in percent",
    "train_count": "Training rows, after balancing",
    "test_count": "Test rows",
    "best_auc_model": "Best model by ROC area",
    "best_f1_model": "Best model by F1",
}


def write_report(run: Run) -> None:
    """Write the report tables and Markdown page from the run's available results."""
    artifacts_df = read_summaries(run.spark, run.base)

    def write_and_collect(name: str) -> list[Row]:
        path = run.report_path(f"{name}.parquet")
        return tables.write_table(REPORT_TABLES[name](artifacts_df), path).collect()

    def read_importances() -> list[Row]:
        if not run.has_output(IMPORTANCE_TABLE):
            return []
        return sorted(run.read_output(IMPORTANCE_TABLE).collect())

    jobs = [
        read_importances,
        *[partial(write_and_collect, name) for name in REPORT_TABLES],
    ]
    importances, summary_rows, training_times, metrics, confusion_cells = (
        run_concurrently(run.spark, jobs)
    )
    sections = {
        "Summary": _table(
            ["fact", "value"],
            [
                (label, row[column])
                for row in summary_rows
                for column, label in _FACT_LABELS.items()
            ],
        ),
        "Features": _render_records_table(
            _describe_used_features(run), "feature", "kind", "meaning"
        ),
        "Training": _render_records_table(training_times, "model", "training_time_sec"),
        "Models on the test set, best in bold": _render_comparison_table(metrics),
        "Confusion matrices": _render_records_table(
            confusion_cells, "model", "actual", "predicted", "flights"
        ),
        "What the forest relies on": _render_records_table(
            importances, "slot", "feature_name", "importance"
        ),
    }
    body = "".join(f"\n## {title}\n\n{table}\n" for title, table in sections.items())
    files.write_text(run.spark, run.report_path(PAGE), f"# Flight delay report\n{body}")
    run.log.info("stored the report as %s", run.report_path(PAGE))


def _describe_used_features(run: Run) -> list[dict[str, object]]:
    feature_names = run.summary(FEATURE_NAMES)
    used_names = {
        *feature_names.get("numerical", ()),
        *feature_names.get("categorical_hashed", ()),
    }
    return [
        entry
        for entry in describe_features(run.settings.features)
        if entry["feature"] in used_names
    ]


def _render_comparison_table(metrics: Sequence[Row]) -> str:
    cells_by_model: dict[str, dict[str, str]] = {}
    for row in metrics:
        bold = "**" if row.is_best else ""
        cells_by_model.setdefault(row.model_label, {})[row.metric] = (
            bold + _format_cell(row.metric_value) + bold
        )
    rows = [
        [model, *map(cells.get, METRICS)] for model, cells in cells_by_model.items()
    ]
    return _table(["model", *METRICS], rows)


def _render_records_table(records: Iterable[Mapping | Row], *columns: str) -> str:
    return _table(
        columns, [[record[column] for column in columns] for record in records]
    )


def _table(header: Sequence[str], rows: Sequence[Sequence[object]]) -> str:
    if not rows:
        return "Not available."
    lines = [[name.replace("_", " ") for name in header], ["---"] * len(header), *rows]
    return "\n".join(f"| {' | '.join(map(_format_cell, line))} |" for line in lines)


def _format_cell(value: object) -> str:
    if isinstance(value, (int, float)):
        return f"{round(value, 4):,}"
    return "n/a" if value is None else str(value)
