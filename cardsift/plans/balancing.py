"""Queries for class balancing and the nearest-neighbour searches it depends on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.balance import balance_features
from cardsift.operators.neighbors import find_nearest_neighbors
from cardsift.operators.smote import profile_balanced_features, smote
from cardsift.plans.features import PREPARE_TRAINING_FEATURES_SQL
from cardsift.plans.steps import materialize_training_features, build_training_features
from cardsift.plans.tables import TRAIN, load
from cardsift.schemas import FEATURES
from cardsift.sources.workspace import checkpoint, new_scratch_path

# Features for which distance is meaningful; excludes ids and categorical codes.
_CONTINUOUS_FEATURES = ("amt", "lat", "long", "city_pop", "merch_lat", "merch_long")


def _brute_force_knn_sql(frauds: str, diff_exprs: Sequence[str]) -> str:
    """Build the brute-force k-NN query that tests use as a reference for the Spark search."""
    return f"""
WITH frauds AS ({frauds})
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY squared, neighbor_id))::INT
           AS neighbor_rank,
       neighbor_id, sqrt(squared) AS distance
FROM (SELECT a.row_id, b.row_id AS neighbor_id,
             {" + ".join(f"({diff}) * ({diff})" for diff in diff_exprs)} AS squared
      FROM frauds a JOIN frauds b ON a.row_id != b.row_id)
QUALIFY neighbor_rank <= 5"""


def _load_continuous_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frauds_df = load(spark, data_dir, TRAIN).filter("is_fraud = 1")
    return checkpoint(frauds_df.select("row_id", *_CONTINUOUS_FEATURES))


def smote_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's five nearest fraud neighbours on all unscaled features, as SMOTE does."""
    frauds_df = checkpoint(
        build_training_features(spark, data_dir).filter("is_fraud = 1")
    )
    return find_nearest_neighbors(frauds_df, FEATURES)


SMOTE_NEIGHBORS_SQL = _brute_force_knn_sql(
    f"FROM ({PREPARE_TRAINING_FEATURES_SQL}) WHERE is_fraud = 1",
    [f"a.{name}::DOUBLE - b.{name}::DOUBLE" for name in FEATURES],
)


def smote_neighbors_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's five nearest frauds on continuous features, scaled so none dominates."""
    frauds_df = _load_continuous_fraud_features(spark, data_dir)
    return find_nearest_neighbors(frauds_df, _CONTINUOUS_FEATURES, scaled=True)


SMOTE_NEIGHBORS_SCALED_SQL = _brute_force_knn_sql(
    f"""SELECT *, {", ".join(f"stddev_samp({name}) OVER () AS {name}_sd" for name in _CONTINUOUS_FEATURES)}
        FROM train_transactions
        WHERE is_fraud = 1 AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in _CONTINUOUS_FEATURES)}
    """,
    [
        f"coalesce((a.{c}::DOUBLE - b.{c}) / nullif(a.{c}_sd, 0), 0)"
        for c in _CONTINUOUS_FEATURES
    ],
)


def smote_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cheaper scaled search: most neighbours are exact, all within 1.5x the true distance."""
    frauds_df = _load_continuous_fraud_features(spark, data_dir)
    return find_nearest_neighbors(
        frauds_df, _CONTINUOUS_FEATURES, scaled=True, slack=0.5
    )


def build_balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training features plus enough synthetic frauds to balance the classes."""
    features_df = materialize_training_features(spark, data_dir)
    return balance_features(features_df, new_scratch_path(spark, "balanced"))


def balanced_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile features per class after balancing, to check for distortion from synthetic rows."""
    features_df = materialize_training_features(spark, data_dir)
    return profile_balanced_features(smote(features_df))
