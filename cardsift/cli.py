"""The command line: one subcommand per job. Locations are any URI that Spark can reach."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.balance import balance_features
from cardsift.jobs.ingest import (
    check_csv,
    csv_fraud_volume,
    ingest_csv,
    load_transactions,
)
from cardsift.jobs.merge import PaymentTable
from cardsift.jobs.prepare import (
    prepare_with_training_dictionaries,
    prepare_training,
    prepared,
)
from cardsift.jobs.score import score_payments
from cardsift.jobs.train import refresh_model, train_model
from cardsift.jobs.workflow import run_workflow
from cardsift.models.calibration import Calibration
from cardsift.models.candidates import BOOSTING, CANDIDATES, FOREST, RIDGE, Candidate
from cardsift.models.examples import TooFewExamples
from cardsift.models.selection import Search
from cardsift.operators.decisions import decision_quality
from cardsift.operators.smote import SEED
from cardsift.plans.catalog import QUERIES
from cardsift.schemas import FEATURE_TABLE, FEED, MODEL_FEATURES, SCORE_LOG, SchemaError
from cardsift.session import build_session
from cardsift.sources.csv_files import read_csv
from cardsift.sources.screened import ScreenedTable
from cardsift.sources.tables import MAX_FILES, read_table, write_table
from cardsift.sources.workspace import new_scratch_path
from cardsift.streaming import monitors, rows, upserts

_FAMILIES = {candidate.family: candidate for candidate in (RIDGE, FOREST, BOOSTING)}
_TREE_OPTIONS = ("trees", "max_depth", "max_bins")

# Each streaming job, and the locations that it needs besides its source and output.
_STREAM_JOBS = {
    "archive": (rows.Archive, ()),
    "features": (rows.FeatureFeed, ("training",)),
    "score": (rows.Scorer, ("model",)),
    "score-refreshing": (rows.RefreshingScorer, ("registry",)),
    "monitor": (monitors.FraudMonitor, ("model",)),
    "monitor-features": (monitors.FeatureRowMonitor, ("model",)),
    "confusion": (monitors.ConfusionMonitor, ()),
    "daily": (monitors.DailyDetectionMonitor, ()),
    "periods": (monitors.PeriodMonitor, ()),
    "roc": (monitors.RocMonitor, ()),
    "alerts": (upserts.CardAlerts, ()),
    "latest": (upserts.LatestPayments, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Faults in the input end it with a message instead of a traceback."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"cardsift {args.command}")
    try:
        args.run(spark, args)
    except (SchemaError, TooFewExamples, FileNotFoundError) as fault:
        parser.exit(1, f"cardsift: {fault}\n")
    except AnalysisException as fault:
        if fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        parser.exit(1, f"cardsift: {fault}\n")


def _peek(spark: SparkSession, args: Namespace) -> None:
    """Show the inferred types and the first rows of CSV files in any layout."""
    table = read_csv(spark, args.source)
    table.printSchema()
    table.show(args.show)


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Check a folder of CSV exports without loading it, and count its frauds by time of day."""
    for report in (
        *check_csv(spark, args.source),
        csv_fraud_volume(spark, args.source),
    ):
        report.orderBy(report.columns[:2]).show(args.show, truncate=False)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV exports into a typed table, setting bad lines aside."""
    _show_quarantine(
        ingest_csv(spark, args.source, args.output, renumber=args.renumber)
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn payments into a feature table."""
    payments = _load_payments(spark, args.source)
    if args.training:
        _show_quarantine(
            prepare_with_training_dictionaries(payments, args.training, args.output)
        )
    else:
        _show_quarantine(prepare_training(payments, args.output))


def _balance(spark: SparkSession, args: Namespace) -> None:
    """Add synthetic frauds to the output of 'prepare' until both classes are equal."""
    features = read_table(spark, prepared(spark, args.prepared).path, FEATURE_TABLE)
    balance_features(
        features,
        args.output,
        max_files=args.max_files or None,
        seed=args.seed,
        scaled=args.scaled,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the candidates and publish the best to a model registry."""
    selection = train_model(
        _load_payments(spark, args.source), args.registry, _build_search(args)
    )
    selection.leaderboard.show(truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refit one model family with the feed's new labels and publish it to a model registry."""
    history = _load_payments(spark, args.history)
    feed = read_table(spark, args.feed, FEED)
    candidate = _with_tree_options(_FAMILIES[args.family], args)
    refresh_model(history, feed, args.registry, candidate, **_get_fit_options(args))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score payments with a saved model."""
    decision_quality(
        score_payments(_load_payments(spark, args.source), args.model, args.output)
    ).show()


def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Turn scores into probabilities and expected losses, by a saved mapping."""
    if args.learn:
        Calibration.fit(read_table(spark, args.learn, SCORE_LOG)).publish(
            spark, args.mapping
        )
    scored = read_table(spark, args.scored, SCORE_LOG)
    write_table(Calibration.load(spark, args.mapping).apply(scored), args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge feed messages into a table with one row per payment."""
    table = PaymentTable(spark, args.table)
    if args.history:
        table.load(_load_payments(spark, args.history))
    table.merge(read_table(spark, args.feed, FEED))
    table.payments().groupBy("outcome").count().show()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Prepare, balance, train, score and report, in one go."""
    run_workflow(spark, args.train, args.test, args.output, _build_search(args)).show(
        vertical=True
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result = write_table(result, args.output)
    result.show(args.show, truncate=40)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job on a folder of Parquet files."""
    job_class, needs = _STREAM_JOBS[args.job]
    job = job_class(spark, args.output, *(getattr(args, name) for name in needs))
    job.state_partitions = args.state_partitions
    stream = job.start(
        args.source, every=args.every, files_per_batch=args.files_per_batch
    )
    stream.awaitTermination()
    job.result().show(truncate=40)


def _load_payments(spark: SparkSession, source: str) -> DataFrame:
    return load_transactions(spark, source, new_scratch_path(spark, "landed"))


def _build_search(args: Namespace) -> Search:
    return Search(
        [
            _with_tree_options(each, args)
            for each in CANDIDATES
            if each.family in args.families
        ],
        balance_folds=args.balance_folds,
        folds=args.folds,
        parallel_fits=args.parallel_fits,
        **_get_fit_options(args),
    )


def _get_fit_options(args: Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("seed", "scaled", "features", "rows_per_task")
    }


def _with_tree_options(candidate: Candidate, args: Namespace) -> Candidate:
    chosen = {
        name: getattr(args, name) for name in _TREE_OPTIONS if getattr(args, name)
    }
    return replace(candidate, **chosen) if candidate.trees else candidate


def _show_quarantine(table: ScreenedTable) -> None:
    print(f"{table.accepted().count()} rows accepted; quarantined:")
    table.quarantined().groupBy("reason").count().orderBy("reason").show(
        100, truncate=False
    )


def _get_docstring_summary(documented: Callable) -> str:
    return documented.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "cardsift", description="Fraud analytics for card payments on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, *locations: str) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        headline = _get_docstring_summary(run)
        added = commands.add_parser(name, help=headline, description=headline)
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(location)
        return added

    run = command(_run, "train", "test", "output")
    peek = command(_peek, "source")
    inspect = command(_inspect, "source")
    command(_ingest, "source", "output").add_argument(
        "--renumber", action="store_true", help="make row_id unique, as training needs"
    )
    command(_prepare, "source", "output").add_argument(
        "--training",
        help="use the dictionaries in this earlier output instead of fitting new ones",
    )
    balance = command(_balance, "prepared", "output")
    balance.add_argument(
        "--max-files", type=int, default=MAX_FILES, help="0 sets no limit"
    )
    train = command(_train, "source", "registry")
    refresh = command(_refresh, "history", "feed", "registry")
    refresh.add_argument("--family", choices=_FAMILIES, default=BOOSTING.family)
    command(_score, "source", "model", "output")
    command(_calibrate, "scored", "mapping", "output").add_argument(
        "--learn",
        help="first learn the mapping afresh from these scored, labelled rows",
    )
    command(_merge, "feed", "table").add_argument(
        "--history", help="first start the table afresh from these transactions"
    )
    _add_search_options(run)
    _add_search_options(train)
    for fitting in (run, train, refresh):
        _add_fit_options(fitting)
    for balancing in (run, balance, train, refresh):
        balancing.add_argument("--seed", type=int, default=SEED)
        balancing.add_argument(
            "--scaled",
            action="store_true",
            help="find near frauds on standardised features",
        )

    _add_stream_jobs(command(_stream))
    query = command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see 'cardsift list'"
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the whole result here, as Parquet")
    for printing in (peek, inspect, query):
        printing.add_argument(
            "--show", type=int, default=50, help="how many rows to print"
        )
    commands.add_parser("list", help="Name the ready-made queries.")
    return parser


def _add_search_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--families", nargs="+", choices=_FAMILIES, default=list(_FAMILIES)
    )
    command.add_argument(
        "--balance-folds", action="store_true", help="balance inside each fold"
    )
    command.add_argument("--folds", type=int, default=Search.folds)
    command.add_argument("--parallel-fits", type=int, default=Search.parallel_fits)


def _add_fit_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--features", nargs="+", default=MODEL_FEATURES, help="what models see"
    )
    command.add_argument(
        "--rows-per-task", type=int, help="lower it to use a large cluster fully"
    )
    for name in _TREE_OPTIONS:
        command.add_argument(
            f"--{name.replace('_', '-')}", type=int, help="for the tree models"
        )


def _add_stream_jobs(stream: ArgumentParser) -> None:
    jobs = stream.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job_class, needs) in _STREAM_JOBS.items():
        job = jobs.add_parser(
            name,
            help=_get_docstring_summary(job_class),
            description=_get_docstring_summary(job_class),
        )
        for location in ("source", "output", *needs):
            job.add_argument(location)
        job.add_argument(
            "--every", help="keep looking for files this often, as in '30 seconds'"
        )
        job.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
        job.add_argument(
            "--state-partitions", type=int, help="tasks that share a growing state"
        )
