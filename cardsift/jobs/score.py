"""Score a table of payments with a saved model."""

from pyspark.sql import DataFrame

from cardsift.models.fraud_model import FraudModel
from cardsift.schemas import TRANSACTIONS, conform_to_schema
from cardsift.sources.tables import write_table


def score_payments(payments: DataFrame, model_path: str, output: str) -> DataFrame:
    """Overwrite ``output`` with one scored row per payment, and return the result.

    Args:
        model_path: a model registry (its latest version is used) or a specific version directory.
    """
    payments = conform_to_schema(payments, TRANSACTIONS)
    return write_table(
        FraudModel.load(payments.sparkSession, model_path).score(payments), output
    )
