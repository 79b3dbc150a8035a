"""Write a class-balanced training set using SMOTE oversampling."""

import logging

from pyspark.sql import DataFrame

from cardsift.operators.smote import SEED, build_balance_report, smote
from cardsift.schemas import FEATURE_TABLE, conform_to_schema
from cardsift.sources.tables import MAX_FILES, write_table

logger = logging.getLogger(__name__)


def balance_features(
    features: DataFrame,
    output: str,
    *,
    max_files: int | None = MAX_FILES,
    seed: int = SEED,
    scaled: bool = False,
) -> DataFrame:
    """Overwrite ``output/rows`` with the balanced feature table, and return it.

    Class counts before and after balancing are written to ``output/report`` and logged.
    """
    oversampled = smote(
        conform_to_schema(features, FEATURE_TABLE, "the feature table"),
        seed=seed,
        scaled=scaled,
    )
    balanced = write_table(oversampled, f"{output}/rows", max_files)
    for report_row in write_table(
        build_balance_report(balanced), f"{output}/report"
    ).collect():
        logger.info(
            "%s balancing: %d honest rows, %d frauds, ratio %s to 1", *report_row
        )
    return balanced
