"""Train a fraud model and publish it to a registry (a directory of numbered model versions)."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.models.candidates import Candidate
from cardsift.models.examples import training_examples
from cardsift.models.fraud_model import FraudModel
from cardsift.models.selection import Search, Selection
from cardsift.operators.encoding import CategoryDictionaries
from cardsift.operators.features import fit_features
from cardsift.operators.history import PAYMENT_KEY, apply_feed_to_history
from cardsift.operators.smote import SEED, smote
from cardsift.schemas import (
    CATEGORICAL_COLUMNS,
    FEED,
    LABEL,
    MODEL_FEATURES,
    PAYMENT_TIME,
    RAW_FEATURES,
    ROW_ID,
    TRANSACTIONS,
    conform_to_schema,
)
from cardsift.sources.tables import write_table
from cardsift.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)

# Applying the feed shuffles and materializes the full history, so prune names and addresses first.
_REFRESH_COLUMNS = (
    ROW_ID,
    PAYMENT_KEY,
    PAYMENT_TIME,
    *RAW_FEATURES,
    *CATEGORICAL_COLUMNS,
    LABEL,
)


def train_model(
    payments: DataFrame, registry: str, search: Search = Search()
) -> Selection:
    """Build and balance features, select the best candidate and publish it as a new version."""
    dictionaries, features = fit_features(
        conform_to_schema(payments, TRANSACTIONS, "the training input")
    )
    selection = search.select(features)
    with VersionedOutput(payments.sparkSession, registry).publish() as model_dir:
        save_selection(selection, dictionaries, model_dir)
    return selection


def refresh_model(
    history: DataFrame,
    feed: DataFrame | None,
    registry: str,
    candidate: Candidate,
    *,
    seed: int = SEED,
    scaled: bool = False,
    features: Sequence[str] = MODEL_FEATURES,
    rows_per_task: int | None = None,
) -> None:
    """Refit a candidate on the history merged with the feed, and publish a new version.

    Training uses the latest record for each payment, including new payments, late-arriving labels
    and corrections.
    """
    payments = conform_to_schema(history, TRANSACTIONS, "the history")
    if feed is not None:
        messages = conform_to_schema(feed, FEED, "the feed").select(
            *_REFRESH_COLUMNS, "sent_at"
        )
        payments = apply_feed_to_history(payments.select(*_REFRESH_COLUMNS), messages)
    dictionaries, feature_table = fit_features(payments)
    balanced = smote(feature_table, seed=seed, scaled=scaled)
    examples = training_examples(
        balanced, features=features, rows_per_task=rows_per_task
    )
    classifier = candidate.fit(examples, seed=seed)
    with VersionedOutput(history.sparkSession, registry).publish() as model_dir:
        FraudModel(dictionaries, classifier, tuple(features)).save(model_dir)
    logger.info("saved the refitted %s model to %s", candidate.family, model_dir)


def save_selection(
    selection: Selection, dictionaries: CategoryDictionaries, model_dir: str
) -> FraudModel:
    """Save the best model with its category dictionaries and the leaderboard."""
    model = FraudModel(dictionaries, selection.classifier, selection.features)
    model.save(model_dir)
    write_table(selection.leaderboard, f"{model_dir}/leaderboard", max_files=1)
    logger.info("saved the winning %s model to %s", selection.winner.family, model_dir)
    return model


def read_leaderboard(spark: SparkSession, registry: str) -> DataFrame:
    """Read the leaderboard of the latest version, which :func:`train_model` must have published."""
    return spark.read.parquet(
        f"{VersionedOutput(spark, registry).latest_folder()}/leaderboard"
    )
