"""Approximate ROC AUC from a fixed-size histogram, for streams that can't retain every score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsift.functions.numeric import is_binary

BINS = 1 << 14

# Widens the AUC bounds enough to cover floating-point error in their sums.
_ROUNDING_TOLERANCE = "1e-12D"


def compute_score_histogram(scored_df: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Count fraud and legitimate rows per ``bin`` of scores in [0, 1], in batch or streaming mode.

    Bins have equal width on the arcsine scale, so they are narrowest near 0 and 1, where fraud
    scores concentrate. ``tied`` is true when a bin contains only one distinct score.
    """
    return (
        scored_df.filter(is_binary("label"))
        .filter("score BETWEEN 0 AND 1")
        .groupBy(expr(f"int(asin(sqrt(score)) * 2 / pi() * {num_bins:d}) AS bin"))
        .agg(
            expr("count_if(label = 1) AS frauds"),
            expr("count_if(label = 0) AS honest"),
            expr("min(score) = max(score) AS tied"),
        )
    )


def compute_auc_bounds(histogram_df: DataFrame) -> DataFrame:
    """Return one row with exact counts, the estimated ROC AUC, and bounds on the exact AUC.

    The order of a (fraud, legitimate) pair is known unless both fall in the same non-``tied`` bin.
    Such a pair counts as 0.5 in the estimate, 0 in the lower bound and 1 in the upper bound.
    """
    pair_count_sql = "double(sum(frauds)) * sum(honest)"
    # The unpartitioned window processes only one row per bin.
    return (
        histogram_df.selectExpr(
            "*", "sum(honest) OVER (ORDER BY bin) - honest / 2 AS beaten"
        )
        .selectExpr(
            "coalesce(sum(frauds + honest), 0) AS n",
            "coalesce(sum(frauds), 0) AS frauds",
            f"try_divide(sum(frauds * beaten), {pair_count_sql}) AS auc_roc",
            f"try_divide(sum(IF(tied, 0, frauds * (honest / 2))), {pair_count_sql}) + {_ROUNDING_TOLERANCE} AS doubt",
        )
        .selectExpr(
            "* EXCEPT (doubt)",
            "auc_roc - least(doubt, auc_roc) AS auc_lo",
            "auc_roc + least(doubt, 1 - auc_roc) AS auc_hi",
        )
    )
