"""The command line. Every location may be a path or any URI that Spark can reach."""

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from importlib import import_module

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from latebird import queries
from latebird.ml.features import NUM_HASH_BUCKETS, FeatureSpec
from latebird.ml.training import predict_upcoming
from latebird.operators.cleaning import clean
from latebird.operators.sampling import DEFAULT_SAMPLER, Sampler
from latebird.plans.loading import RawStore
from latebird.plans.publishing import Outputs
from latebird.plans.revising import RevisedFlightTable
from latebird.plans.run import OUTPUT_SETTING, RAW_TABLE, Run
from latebird.plans.runner import STAGES, run_stages, read_stage_status
from latebird.plans.settings import Settings
from latebird.queries.publishing import PUBLISHABLE, publish
from latebird.session import configured, get_session
from latebird.streaming.cleaning import FlightCleaner
from latebird.streaming.feed_profile import FeedProfiler
from latebird.streaming.ingest import FileIngest
from latebird.streaming.monitor import ModelMonitor
from latebird.streaming.revisions import RevisionTracker
from latebird.streaming.scoring import DepartureScorer
from latebird.streaming.sources import watch_landing, watch_table

STREAMS = {
    "ingest": FileIngest,
    "clean": FlightCleaner,
    "score": DepartureScorer,
    "feed": FeedProfiler,
    "monitor": ModelMonitor,
    "revisions": RevisionTracker,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("latebird").setLevel(logging.INFO)
    options.command(options)


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``(spark, data_dir)`` in ``latebird.queries``, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
        and name[0] != "_"
    }


def _run(options: Namespace) -> None:
    """Go from landed CSV files to trained models and a report."""
    settings = Settings(
        any_layout=options.any_layout,
        features=FeatureSpec(hash_slots=options.hash_slots),
        sampler=Sampler(options.test_share, options.seed),
        models=options.models,
        fit_partitions=options.fit_partitions,
    )
    inputs = {RAW_TABLE: options.raw_table} if options.raw_table else {}
    stages = options.stages or [
        stage for stage in STAGES if not (inputs and stage == "ingest")
    ]
    run = Run(get_session(), options.base, options.landing, inputs, settings)
    run_stages(run, stages, options.resume)


def _status(options: Namespace) -> None:
    """Tell how far a run has come."""
    run = Run(get_session(), options.base)
    for stage in STAGES:
        status = read_stage_status(run, stage)
        outcome = "finished" if status.finished else "left unfinished"
        print(
            stage,
            f"{outcome} in attempt {status.attempt}" if status.attempt else "not begun",
        )


def _load(options: Namespace) -> None:
    """Add newly landed files to a growing raw table."""
    load = RawStore(get_session(), options.store).load(options.landing)
    print("no new files" if load is None else f"stored load {load}")


def _merge(options: Namespace) -> None:
    """Merge revised filings into a stored clean table."""
    spark = get_session()
    table = RevisedFlightTable(spark, options.store)
    if options.start_from:
        table.create(clean(spark.read.parquet(options.start_from)))
    table.merge(spark.read.parquet(options.revisions))


def _compact(options: Namespace) -> None:
    """Work the merged filings into a stored clean table, which makes reading it faster."""
    RevisedFlightTable(get_session(), options.store).compact()


def _score(options: Namespace) -> None:
    """Score a table of schedules with a saved model."""
    feed = get_session().read.parquet(options.schedules)
    _write_or_show(
        predict_upcoming(PipelineModel.load(options.model), feed), options.output
    )


def _stream(options: Namespace) -> None:
    """Process the files that appear in a folder, going on from where the last call stopped."""
    kind = STREAMS[options.kind]
    if (kind is DepartureScorer) != bool(options.model):
        raise SystemExit("--model is needed for the stream 'score', and for no other")
    spark = get_session()
    job = (
        kind(spark, options.store, options.model)
        if options.model
        else kind(spark, options.store)
    )
    watch = watch_landing if kind is FileIngest else watch_table
    stream = watch(spark, options.source, files_per_batch=options.files_per_batch)
    job.start(stream, options.every).awaitTermination()


def _job(options: Namespace) -> None:
    """Run a ready-made job over a folder of Parquet tables."""
    job = get_builtin_jobs().get(options.name)
    if job is None:
        raise SystemExit(
            f"there is no job {options.name!r}; 'latebird jobs' lists them"
        )
    spark = get_session()
    with (
        configured(spark, OUTPUT_SETTING, options.base)
        if options.base
        else nullcontext()
    ):
        _write_or_show(job(spark, options.data_dir), options.output)


def _publish(options: Namespace) -> None:
    """Save the quarantine tables or final models of jobs where later jobs find them by name."""
    for output in publish(
        Outputs(get_session(), options.base), options.data_dir, options.jobs
    ):
        print(f"{output.job}: {output.kind} {output.location}")


def _jobs(_options: Namespace) -> None:
    """List the ready-made jobs."""
    purposes = {
        name: job.__doc__.splitlines()[0] for name, job in get_builtin_jobs().items()
    }
    print("\n".join(f"{name:<28} {purpose}" for name, purpose in purposes.items()))


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="latebird", description="Flight delay analytics and prediction."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, **positional: str) -> ArgumentParser:
        purpose = inspect.getdoc(function)
        added = commands.add_parser(
            function.__name__[1:], help=purpose, description=purpose
        )
        added.set_defaults(command=function)
        for name, meaning in positional.items():
            added.add_argument(name, help=meaning)
        return added

    run = command(_run, base="the location of raw/, processed/, output/ and report/")
    run.add_argument(
        "--stages", nargs="+", choices=STAGES, help="run only these stages"
    )
    run.add_argument(
        "--resume", action="store_true", help="skip the stages that are up to date"
    )
    run.add_argument("--landing", help="read the CSV files from here instead of raw/")
    run.add_argument(
        "--raw-table", help="start from this Parquet table instead of CSV files"
    )
    run.add_argument(
        "--any-layout", action="store_true", help="load each file by its own header"
    )
    run.add_argument(
        "--hash-slots",
        type=int,
        default=NUM_HASH_BUCKETS,
        help="slots for the categories",
    )
    run.add_argument("--test-share", type=float, default=DEFAULT_SAMPLER.test_share)
    run.add_argument(
        "--seed", type=int, default=DEFAULT_SAMPLER.seed, help="seed of the split"
    )
    run.add_argument(
        "--fit-partitions", type=int, help="partitions of the training rows"
    )
    run.add_argument(
        "--models", type=json.loads, default={}, help='like {"gbt": {"maxIter": 50}}'
    )

    command(_status, base="the location of the run")
    command(
        _load, landing="the folder of CSV files", store="the folder of the raw table"
    )
    merge = command(
        _merge, revisions="a table of filings", store="the folder of the clean table"
    )
    merge.add_argument(
        "--start-from", help="first fill the clean table from this raw table"
    )
    command(_compact, store="the folder of the clean table")

    stream = command(_stream)
    stream.add_argument("kind", choices=STREAMS)
    stream.add_argument("source", help="the folder to watch")
    stream.add_argument("store", help="the folder for the job's tables and checkpoint")
    stream.add_argument("--model", help="the saved model to score with")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    score = command(
        _score, model="a saved model", schedules="a table of upcoming flights"
    )
    job = command(_job, name="the job", data_dir="the folder of tables")
    for with_result in (score, job):
        with_result.add_argument(
            "--output", help="write a new table here instead of showing rows"
        )
    job.add_argument(
        "--base", help="keep the tables and models that the job saves below here"
    )
    publishing = command(
        _publish, data_dir="the folder of tables", base="where to save"
    )
    publishing.add_argument("jobs", nargs="+", choices=PUBLISHABLE)
    command(_jobs)
    return parser
