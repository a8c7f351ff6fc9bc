"""Reports on previous runs, built from their JSON summaries in the ``run_artifacts`` table."""

from pyspark.sql import DataFrame, SparkSession

from latebird.operators import summaries
from latebird.plans.run import Run
from latebird.sources.tables import read_table, write_table

_WITH_DOCUMENTS_SQL = """
WITH documents AS (
    SELECT run_id, artifact, written_at,
        CASE WHEN json_valid(body) THEN IF(json_type(body) = 'OBJECT', body::JSON, NULL) END AS doc
    FROM run_artifacts),
recorded AS (
    SELECT run_id, unnest(json_keys(doc)) AS model,
        generate_subscripts(json_keys(doc), 1) AS listed, unnest(json_extract(doc, '$.*')) AS doc
    FROM documents WHERE artifact = 'all_metrics')
"""


def _json_bigint_sql(path: str) -> str:
    return f"""IF(json_type(doc, {path}) IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(json_extract_string(doc, {path}) AS BIGINT), NULL)"""


def _json_double_sql(path: str, json_col: str = "doc") -> str:
    return f"""IF(json_type({json_col}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(json_extract_string({json_col}, {path}) AS DOUBLE), NULL)"""


def _best_model_sql(metric: str, alias: str) -> str:
    return f"""
        SELECT run_id, model AS {alias}_model, coalesce({_json_double_sql(f"'$.{metric}'")}, 0) AS {alias}
        FROM recorded
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {alias} DESC, listed) = 1
    """


def build_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row of key statistics per run, using whichever summaries are readable."""
    report_df = summaries.run_facts(read_table(spark, data_dir, "run_artifacts"))
    return write_table(
        report_df, Run.of_session(spark).report_path("run_facts.parquet")
    )


RUN_REPORT_SQL = f"""
{_WITH_DOCUMENTS_SQL}
SELECT run_id, raw_rows, raw_columns, clean_rows, coalesce(zeros, 0) AS on_time,
    coalesce(ones, 0) AS delayed,
    IF(on_time + delayed > 0, 100 * delayed / (on_time + delayed), 0) AS delayed_pct,
    train_count, test_count, best_auc_model, best_auc, best_f1_model, best_f1
FROM (SELECT DISTINCT run_id FROM documents)
LEFT JOIN (
    SELECT run_id, {_json_bigint_sql("'$.total_rows'")} AS raw_rows,
        {_json_bigint_sql("'$.total_cols'")} AS raw_columns
    FROM documents WHERE artifact = 'dataset_summary') USING (run_id)
LEFT JOIN (
    SELECT run_id, {_json_bigint_sql("'$.final_rows'")} AS clean_rows,
        {_json_bigint_sql("'$.class_distribution.0'")} AS zeros,
        {_json_bigint_sql("'$.class_distribution.1'")} AS ones
    FROM documents WHERE artifact = 'preprocessing_stats') USING (run_id)
LEFT JOIN (
    SELECT run_id, {_json_bigint_sql("'$.train_count'")} AS train_count,
        {_json_bigint_sql("'$.test_count'")} AS test_count
    FROM documents WHERE artifact = 'train_results') USING (run_id)
LEFT JOIN ({_best_model_sql("auc_roc", "best_auc")}) USING (run_id)
LEFT JOIN ({_best_model_sql("f1_score", "best_f1")}) USING (run_id)
"""


def report_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's recorded metrics by model, flagging the best for each metric."""
    return summaries.metric_table(read_table(spark, data_dir, "run_artifacts"))


METRIC_TABLE_SQL = f"""
{_WITH_DOCUMENTS_SQL},
cells AS (
    SELECT run_id, model, metric,
        CASE model WHEN 'logistic_regression' THEN 'Logistic Regression'
            WHEN 'random_forest' THEN 'Random Forest' WHEN 'gbt' THEN 'Gradient Boosted Trees'
            ELSE model END AS model_label,
        {_json_double_sql("'$.' || metric")} AS metric_value
    FROM (
        SELECT *, unnest(['auc_roc', 'accuracy', 'f1_score', 'precision', 'recall']) AS metric
        FROM recorded))
SELECT *, max(metric_value) OVER (PARTITION BY run_id, metric) - metric_value < 1e-6 AS is_best
FROM cells WHERE metric_value IS NOT NULL
"""


def report_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded confusion matrix for each run and model, one row per labelled cell."""
    return summaries.confusion_cells(read_table(spark, data_dir, "run_artifacts"))


CONFUSION_CELLS_SQL = f"""
{_WITH_DOCUMENTS_SQL}
SELECT run_id, model, cell, IF(cell IN ('fn', 'tp'), 'Delayed', 'On-time') AS actual,
    IF(cell IN ('fp', 'tp'), 'Delayed', 'On-time') AS predicted,
    {_json_bigint_sql("'$.confusion_matrix.' || cell")} AS flights
FROM (SELECT *, unnest(['tn', 'fp', 'fn', 'tp']) AS cell FROM recorded) WHERE flights IS NOT NULL
"""


def report_training_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training time and train/test row counts for each run and model."""
    return summaries.training_times(read_table(spark, data_dir, "run_artifacts"))


TRAINING_TIMES_SQL = f"""
{_WITH_DOCUMENTS_SQL}
SELECT run_id, model,
    array_to_string(
        [upper(w[1]) || lower(w[2:]) FOR w IN regexp_split_to_array(model, '[_ ]')], ' '
    ) AS model_label,
    {_json_double_sql("'$.training_time_sec'", "record")} AS training_time_sec,
    {_json_bigint_sql("'$.train_count'")} AS train_count, {_json_bigint_sql("'$.test_count'")} AS test_count
FROM (
    SELECT *, unnest(json_keys(doc, '$.models')) AS model,
        unnest(json_extract(doc, '$.models.*')) AS record
    FROM documents WHERE artifact = 'train_results')
"""


def run_artifact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unreadable and stale summaries, and flag the stages that must be rerun."""
    return summaries.audit_summaries(read_table(spark, data_dir, "run_artifacts"))


ARTIFACT_AUDIT_SQL = f"""
{_WITH_DOCUMENTS_SQL},
expected AS (
    SELECT run_id, unnest(range(4)) AS stage,
        unnest(['dataset_summary', 'preprocessing_stats', 'train_results', 'all_metrics'])
            AS artifact
    FROM (SELECT DISTINCT run_id FROM documents)),
judged AS (
    SELECT run_id, stage, artifact,
        CASE WHEN written_at IS NULL THEN 'missing' WHEN doc IS NULL THEN 'unreadable'
            WHEN max(written_at) OVER (PARTITION BY run_id ORDER BY stage) > written_at THEN 'stale'
            ELSE 'ok' END AS status
    FROM expected LEFT JOIN documents USING (run_id, artifact))
SELECT run_id, artifact, status,
    bool_or(status <> 'ok') OVER (PARTITION BY run_id ORDER BY stage) AS must_rerun
FROM judged
"""
