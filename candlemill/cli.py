"""Command-line interface: ``python -m candlemill --data DIR --output DIR <command>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import queries as reports
from candlemill.errors import JobStopped
from candlemill.forecasting import queries as models
from candlemill.forecasting.recurrent_training import Schedule
from candlemill.forecasting.windows import LABEL_LEAD
from candlemill.forecasting.workflow import STAGES, ForecastWorkflow, NetworkWorkflow
from candlemill.operators.cleaning import INDEX_GROUP
from candlemill.plans import queries as batch
from candlemill.plans.mart import build_mart, mart_store
from candlemill.plans.nightly import run_nightly, run_update
from candlemill.plans.raw_store import collect_vendor_files, vendor_store
from candlemill.session import build_session
from candlemill.sources.database import DatabaseTable
from candlemill.sources.stores import write_report
from candlemill.sources.tables import read_table, stream_table
from candlemill.sources.topics import FolderTopic, KafkaTopic, Topic
from candlemill.sources.vendor import read_vendor_folder
from candlemill.streaming import queries as streams
from candlemill.streaming.refresh import start_refresh_service
from candlemill.streaming.runs import StreamRun, await_all

log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (batch, reports, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMING_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "run" in inspect.signature(query).parameters
]
SCHEDULE_OPTIONS = {
    "epochs": "most passes of the network's training, and of each copy's tuning",
    "patience": "passes without a gain that end the training",
    "tuning_patience": "passes without a gain that end a copy's tuning",
    "tuned_layers": "how many of the last layers a copy changes; default: all",
}


def collect(spark: SparkSession, options: Namespace) -> None:
    """Collect the index members' vendor files into one clean store."""
    landing_dir = options.landing
    members_df = read_table(spark, options.data, "index_members")
    files_df = (
        read_vendor_folder(spark, landing_dir)
        if landing_dir
        else read_table(spark, options.data, "vendor_files")
    )
    store = vendor_store(spark, f"{options.output}/vendor_bars")
    collect_vendor_files(
        files_df,
        members_df,
        store,
        f"{options.output}/reports/skipped_files",
        options.group,
    )


def nightly(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the raw store, the feature table and the mart."""
    run = run_nightly(spark, options.data, options.output, options.as_of, options.group)
    write_report(run.report, f"{options.output}/reports/nightly", "index members")
    run.require_success()


def update(spark: SparkSession, options: Namespace) -> None:
    """Apply all newly landed bars to the nightly outputs and the indicator state, without rewriting all history."""
    run_update(spark, options.data, options.output, options.group)


def mart(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dashboard mart, as files or in a database."""
    target = mart_store(spark, f"{options.output}/mart")
    if options.jdbc_url:
        target = DatabaseTable(options.jdbc_url, options.table, options.layout)
    build_mart(read_table(spark, options.data, "daily_bars"), target, options.as_of)


def forecast(spark: SparkSession, options: Namespace) -> None:
    """Build model features, train, tune per ticker and publish predictions."""
    workflow = ForecastWorkflow(spark, options.data, options.output, options.label_lead)
    if options.network:
        schedule = Schedule(
            **{name: getattr(options, name) for name in SCHEDULE_OPTIONS}
        )
        workflow = NetworkWorkflow(spark, options.data, options.output, schedule)
    workflow.run(options.stages, options.resume)


def registry(spark: SparkSession, options: Namespace) -> None:
    """Tune all models, add them to the model registry, and write a registry health report."""
    health_df = models.tuned_registry_run(spark, options.data, options.output)
    write_report(
        health_df, f"{options.output}/reports/registry", "tickers and horizons"
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Publish the day's minute bars for each valid dashboard request, resuming from the last checkpoint."""
    run = _build_stream_run(options)
    topic = _build_topic(options) or FolderTopic(f"{options.output}/topic")
    requests_df = stream_table(
        spark, options.data, "refresh_requests", run.files_per_batch
    )
    await_all(
        start_refresh_service(
            requests_df,
            lambda: read_table(spark, options.data, "minute_bars"),
            topic,
            run,
        )
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query, resuming from the last checkpoint."""
    query_kwargs = {
        name: value
        for name, value in {
            "topic": _build_topic(options),
            "sink": options.sink,
        }.items()
        if value
    }
    if unsupported := set(query_kwargs) - set(
        inspect.signature(QUERIES[options.name]).parameters
    ):
        raise JobStopped(
            f"{options.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    QUERIES[options.name](
        spark, options.data, _build_stream_run(options), **query_kwargs
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query and write its result to a report of the same name."""
    write_report(
        QUERIES[options.name](spark, options.data),
        f"{options.output}/reports/{options.name}",
        "result rows",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser("candlemill", description="Market-data jobs on Spark.")
    parser.add_argument("--data", required=True, help="folder of the landed tables")
    parser.add_argument(
        "--output", required=True, help="folder of the stores, models and reports"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        job: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    group_parser, as_of_parser, stream_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    group_parser.add_argument(
        "--group", default=INDEX_GROUP, help="index group whose members are kept"
    )
    as_of_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="default: the latest bar"
    )
    stream_parser.add_argument(
        "--topic", help="a topic's folder, or with --brokers its name"
    )
    stream_parser.add_argument("--brokers", help="Kafka bootstrap servers")
    stream_parser.add_argument(
        "--once", action="store_true", help="work off the backlog and stop"
    )
    stream_parser.add_argument(
        "--seconds",
        type=float,
        default=StreamRun.interval.total_seconds(),
        help="between batches",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=StreamRun.files_per_batch
    )
    stream_parser.add_argument(
        "--lateness-hours",
        type=float,
        default=1,
        help="until a request's outcome is published",
    )

    add_command(nightly, group_parser, as_of_parser)
    add_command(update, group_parser)

    command = add_command(collect, group_parser)
    command.add_argument(
        "--landing",
        help="folder of <ticker>.csv files; default: the vendor_files table",
    )

    command = add_command(mart, as_of_parser)
    command.add_argument("--jdbc-url", help="write to this database instead of files")
    command.add_argument("--table", default="price_mart")
    command.add_argument("--layout", default="", help="appended to CREATE TABLE")

    command = add_command(forecast)
    command.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    command.add_argument(
        "--resume", action="store_true", help="skip the finished stages"
    )
    command.add_argument(
        "--label-lead",
        type=int,
        default=LABEL_LEAD,
        help="rows from a window to its targets",
    )
    command.add_argument(
        "--network",
        action="store_true",
        help="use the recurrent network, not the linear model",
    )
    for name, help_text in SCHEDULE_OPTIONS.items():
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=getattr(Schedule, name),
            help=help_text,
        )

    add_command(registry)
    add_command(refresh, stream_parser)
    command = add_command(stream, stream_parser)
    command.add_argument("name", choices=STREAMING_QUERIES)
    command.add_argument(
        "--sink",
        choices=["console"],
        help="show the speed layer's changes and store none",
    )

    add_command(query).add_argument("name", choices=sorted(QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        options.job(
            SparkSession.getActiveSession()
            or build_session(f"candlemill-{options.job.__name__}"),
            options,
        )
    except JobStopped as exc:
        log.error("stopped: %s", exc)
        return 1
    return 0


def _build_stream_run(options: Namespace) -> StreamRun:
    return StreamRun(
        options.output,
        interval=None if options.once else timedelta(seconds=options.seconds),
        lateness=timedelta(hours=options.lateness_hours),
        files_per_batch=options.files_per_batch,
    )


def _build_topic(options: Namespace) -> Topic | None:
    if options.topic:
        return (
            KafkaTopic(options.brokers, options.topic)
            if options.brokers
            else FolderTopic(options.topic)
        )
    if options.brokers:
        raise JobStopped("--brokers needs --topic")
    return None
