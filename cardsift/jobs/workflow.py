"""End-to-end batch workflow: prepare, balance, select a model, score the test set and report.

Each run writes a numbered version under the output path, containing:

=================  ==============================================================
``landed/``        typed rows and quarantined lines from any CSV input
``train/``         training features, quarantined rows and category dictionaries
``test/``          test features and quarantined rows
``balanced/``      the balanced training set and the class counts
``model/``         the best classifier, its dictionaries and the leaderboard
``scored/``        every test payment with its score and prediction
``reports/``       ``money``, ``confusion``, ``roc`` and ``summary``
=================  ==============================================================

A run is committed only after all of its outputs are written. If it is interrupted, the next run
reuses the uncommitted version and overwrites its contents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.concurrency import in_parallel
from cardsift.jobs.balance import balance_features
from cardsift.jobs.ingest import load_transactions
from cardsift.jobs.prepare import (
    prepare_for_scoring,
    prepare_training,
    load_dictionaries,
)
from cardsift.jobs.train import save_selection
from cardsift.models.selection import Search
from cardsift.operators.curves import roc_points
from cardsift.operators.decisions import decision_quality, summarize_holdout, reconcile
from cardsift.sources.tables import write_table
from cardsift.sources.versions import VersionedOutput


def run_workflow(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    search: Search = Search(),
) -> DataFrame:
    """Run the full workflow on training and test datasets, each in CSV or Parquet format.

    Returns:
        A single-row summary of the run.
    """
    with VersionedOutput(spark, output).publish() as run_dir:
        train_payments = load_transactions(spark, train_path, f"{run_dir}/landed/train")
        test_payments = load_transactions(spark, test_path, f"{run_dir}/landed/test")

        features = prepare_training(train_payments, f"{run_dir}/train").accepted()
        test_features = prepare_for_scoring(
            test_payments, f"{run_dir}/train", f"{run_dir}/test"
        )
        balanced = balance_features(
            features,
            f"{run_dir}/balanced",
            max_files=None,
            seed=search.seed,
            scaled=search.scaled,
        )

        selection = search.select(features, balanced)
        model = save_selection(
            selection, load_dictionaries(spark, f"{run_dir}/train"), f"{run_dir}/model"
        )
        scored = write_table(model.score_features(test_features), f"{run_dir}/scored")

        metadata_cols = [
            lit(features.count()).cast("bigint").alias("train_rows"),
            lit(balanced.count()).cast("bigint").alias("balanced_rows"),
            lit(selection.winner.family).alias("best_family"),
        ]
        return _write_reports(scored, metadata_cols, f"{run_dir}/reports")


def _write_reports(
    scored: DataFrame, metadata_cols: Sequence[Column], output: str
) -> DataFrame:
    """Write all reports in parallel, and return the summary with ``metadata_cols`` prepended."""
    reports = {
        "summary": lambda df: summarize_holdout(df).select(*metadata_cols, "*"),
        "money": reconcile,
        "confusion": decision_quality,
        "roc": roc_points,
    }

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name](scored), f"{output}/{name}")

    return in_parallel(scored.sparkSession, write_report, reports, len(reports))[0]
