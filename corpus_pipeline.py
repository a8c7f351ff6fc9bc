"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.llm import byte_bpe, language_id, minhash, mixing, secret_scan
from latebird.llm.queries import TRAINING_MIXTURE
from latebird.llm.rows import pack_rows, unpack_rows
from latebird.session import configured, get_session
from latebird.sources import files
from latebird.sources.tables import read_table, table_path, write_table
from latebird.sources.workspace import new_scratch_path, temporary

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    The language model is fitted on the input's ``lang`` column. With fewer than two distinct
    languages, every text containing a letter is kept. Duplicate rows are all kept or all dropped.
    """
    _configure_arrow_batch_size(spark)
    identified_df = language_id.identify_languages(
        pack_rows(docs, text=F.col("text")), language_id.fit(docs)
    )
    return unpack_rows(identified_df.filter(~F.col("ambiguous")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of 5-word shingles, keeping one row per cluster.

    The row with the smallest ``doc_id`` is kept. Null texts and texts with no words pass through.
    """
    _configure_arrow_batch_size(spark)
    return minhash.deduplicate(docs, minhash.MinHashConfig(shingle_words=5, percent=80))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null texts stay null."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them.

    Copies keep their ``doc_id``. Null counts as its own source. Texts with no words are dropped.
    """
    required_cols = {name: F.col(name) for name in ("doc_id", "source", "text")}
    return unpack_rows(mixing.mix(pack_rows(docs, **required_cols), TRAINING_MIXTURE))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text. Null text is treated as empty,
    and existing columns with the same names are overwritten.
    """
    _configure_arrow_batch_size(spark)
    encoded_df = byte_bpe.round_trip(
        pack_rows(docs, text=F.col("text")), byte_bpe.Vocabulary.load()
    )
    check_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded").cast("string") == F.coalesce("text", F.lit("")),
    }
    return unpack_rows(
        encoded_df.withColumns(check_cols), "token_ids", *check_cols
    ).drop("text")


def _get_max_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(_BATCH_BYTES_CONF_KEY, "4m")


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches to limit Python worker memory, unless a size is already set."""
    spark.conf.set(_BATCH_BYTES_CONF_KEY, _get_max_batch_bytes(spark))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes ``<stage>.parquet`` under ``output``, which the next stage reads. ``output``
    defaults to a new directory in the shared workspace. To resume an interrupted run, set
    ``start_at`` to the name of a stage whose predecessor has completed.
    """
    output = output or new_scratch_path(spark, "corpus")
    stage_names = [name for name, _ in STAGES]
    start_index = stage_names.index(start_at) if start_at else 0
    if start_index == 0:
        docs = read_table(spark, sf_dir, "documents")
    elif files.exists(
        spark, files.join(table_path(output, stage_names[start_index - 1]), "_SUCCESS")
    ):
        docs = read_table(spark, output, stage_names[start_index - 1])
    else:
        raise FileNotFoundError(
            f"{output} holds no finished result of {stage_names[start_index - 1]}"
        )

    with configured(spark, _BATCH_BYTES_CONF_KEY, _get_max_batch_bytes(spark)):
        for name, stage in STAGES[start_index:]:
            with temporary(spark):
                docs = write_table(stage(spark, docs, sf_dir), table_path(output, name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(
        description="Turn raw documents into a tokenised training mixture."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for each stage's table")
    parser.add_argument(
        "--start-at", choices=dict(STAGES), help="reuse the stages before this one"
    )
    options = parser.parse_args(argv)
    spark = get_session("corpus-pipeline")
    run(spark, options.data_dir, options.output, options.start_at)
    for name, _ in STAGES:
        if files.exists(spark, table_path(options.output, name)):
            print(f"{name}: {read_table(spark, options.output, name).count()} rows")


if __name__ == "__main__":
    main()
