"""Class balancing by synthetic minority oversampling.

Implements SMOTE (Chawla, Bowyer, Hall and Kegelmeyer, JAIR 16, 2002): each synthetic row is a
random interpolation between a minority row (the base) and one of its nearest minority neighbours.

Only minority rows are shuffled. The (base, neighbour) pairs are built first, and each pair then
generates its share of synthetic rows locally. All random values are hashes of the seed and an id,
so the result is deterministic regardless of input partitioning or task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardsift.functions.sql_text import quoted
from cardsift.operators.columns import select_finite_values, aggregate_per_column
from cardsift.operators.neighbors import DEFAULT_NUM_NEIGHBORS, find_nearest_neighbors
from cardsift.operators.profile import class_sizes, describe
from cardsift.operators.running import add_running_totals
from cardsift.schemas import FEATURES, LABEL, ROW_ID
from cardsift.sources.workspace import checkpoint

# Default seed for all randomness: synthetic rows, cross-validation folds and trees.
SEED = 12
# Measured in rows times features. At eight bytes per value, this is a 16 MB broadcast.
MAX_BROADCAST_VALUES = 2_000_000

_ROWS_PER_CHUNK = 4_096
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 4_000_000
_NUM_SALTS = 1_024


def smote(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    label: str = LABEL,
    id_col: str = ROW_ID,
    k: int = DEFAULT_NUM_NEIGHBORS,
    seed: int = SEED,
    distance_columns: Sequence[str] | None = None,
    scaled: bool = False,
    broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Append synthetic minority rows to ``df`` until both classes are the same size.

    No rows are added if the minority class has fewer than two rows.

    Args:
        df: input with finite numeric ``features``, a 0/1 ``label`` and a unique integer ``id_col``.
            It is scanned three times, so it should be materialized.
        distance_columns: features used for the nearest-neighbour search; all of them by default.
        scaled: measure distance in standard deviations. Otherwise the feature with the largest
            spread dominates.
        broadcast_values: broadcast threshold for the minority class, in rows times features.

    Returns:
        The id, feature and label columns, followed by ``is_synthetic``. Synthetic rows are numbered
        from 0 and record their parent rows in ``base_id`` and ``neighbor_id`` and the interpolation
        factor in ``gap``.
    """
    columns = [quoted(name) for name in (id_col, *features, label)]
    real_df = df.selectExpr(
        *columns,
        "false AS is_synthetic",
        "bigint(NULL) AS base_id",
        "bigint(NULL) AS neighbor_id",
        "double(NULL) AS gap",
    )
    class_counts = class_sizes(df, label)
    num_minority = min(class_counts)
    num_synthetic = max(class_counts) - min(class_counts)
    if num_minority < 2 or not num_synthetic:
        return real_df
    minority_class = class_counts.index(num_minority)
    k = min(k, num_minority - 1)

    minority_df = checkpoint(
        df.filter(f"{quoted(label)} = {minority_class}").selectExpr(*columns)
    )
    neighbors_df = find_nearest_neighbors(
        minority_df, distance_columns or features, k=k, id_col=id_col, scaled=scaled
    ).withColumnRenamed(id_col, "base_id")
    parents_df = minority_df.selectExpr(
        f"bigint({quoted(id_col)}) AS id", "struct(*) AS parent"
    )
    pairs_df = _join_neighbor_rows(
        neighbors_df, parents_df, num_minority * len(features) <= broadcast_values
    )
    # Each pair explodes into many rows, so size partitions by output rather than input.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_synthetic / _MAX_ROWS_PER_TASK),
        min(parallelism, num_synthetic // _MIN_ROWS_PER_TASK),
    )
    pairs_df = _index_neighbor_pairs(
        pairs_df.repartition(num_partitions, "base_id"),
        parents_df,
        num_minority,
        k,
        seed,
    )

    dtypes = dict(df.dtypes)
    synthetic_df = (
        _assign_synthetic_ids(pairs_df, num_minority * k, num_synthetic, num_partitions)
        .withColumn(
            "gap", expr(f"shiftrightunsigned(xxhash64({seed:d}L, id), 11) / {1 << 53}L")
        )
        .selectExpr(
            f"id AS {quoted(id_col)}",
            *(_interpolation_sql(name, dtypes[name]) for name in features),
            f"base.{quoted(label)}",
            "true AS is_synthetic",
            "base_id",
            "neighbor_id",
            "gap",
        )
    )
    return real_df.unionByName(synthetic_df)


def build_balance_report(balanced_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Report class counts and their ratio at each ``stage``: 'before' and 'after' :func:`smote`."""
    is_legit, is_fraud = (f"{quoted(label)} = {value}" for value in (0, 1))
    stages_sql = ", ".join(
        f"'{stage}', count_if({is_legit} AND {predicate}), count_if({is_fraud} AND {predicate})"
        for stage, predicate in (("before", "NOT is_synthetic"), ("after", "true"))
    )
    counts_df = balanced_df.selectExpr(
        f"stack(2, {stages_sql}) AS (stage, major, minor)"
    )
    return counts_df.selectExpr("*", "major DIV nullif(minor, 0) AS ratio")


def profile_balanced_features(
    balanced_df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Profile features per class after :func:`smote`, with the count and mean of the real rows."""
    real_values_df = select_finite_values(
        balanced_df.filter("NOT is_synthetic"), features, [label]
    )
    real_stats_df = aggregate_per_column(
        real_values_df, features, [label], n_real="count({c})", mean_real="avg({c})"
    )
    # The broadcast has one row per class and feature.
    joined_df = broadcast(real_stats_df).join(
        describe(balanced_df, features, label), [label, "col_name"]
    )
    # If a class has no synthetic rows, both means must match exactly regardless of summation order.
    return joined_df.withColumn("mean", expr("IF(n = n_real, mean_real, mean)"))


def _join_neighbor_rows(
    pairs_df: DataFrame, parents_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Join each pair to its ``neighbor`` row."""
    neighbor_rows_df = parents_df.selectExpr("id AS neighbor_id", "parent AS neighbor")
    if use_broadcast:
        return pairs_df.join(broadcast(neighbor_rows_df), "neighbor_id")
    # Duplicate payments share the same few neighbours, which skews the join. Salt the zero-distance
    # pairs and replicate each neighbour row once per salt value that references it.
    salt = expr(f"IF(distance = 0, pmod(xxhash64(base_id), {_NUM_SALTS}), 0)")
    salted_pairs_df = checkpoint(pairs_df.withColumn("salt", salt))
    salted_neighbors_df = (
        salted_pairs_df.select("neighbor_id", "salt")
        .distinct()
        .join(neighbor_rows_df, "neighbor_id")
    )
    return salted_pairs_df.join(salted_neighbors_df, ["neighbor_id", "salt"]).drop(
        "salt"
    )


def _index_neighbor_pairs(
    pairs_df: DataFrame, parents_df: DataFrame, num_minority: int, k: int, seed: int
) -> DataFrame:
    """Index the pairs from 0 to ``num_minority * k - 1`` and join each to its ``base`` row.

    The index cycles through all base rows ``k`` times in random order, using a different neighbour
    of each on every pass. Any prefix of the index therefore covers bases and neighbours evenly.
    """
    hashed_df = parents_df.selectExpr(
        "id AS base_id",
        "parent AS base",
        f"xxhash64({seed:d}L, 'base', id) AS draw",
        "1 AS bases",
    )
    ranked_bases_df = add_running_totals(hashed_df, ["draw", "base_id"], ["bases"])
    return pairs_df.join(ranked_bases_df, "base_id").selectExpr(
        f"running_bases - 1 + {num_minority}L * pmod(pmod(draw, {k}) + neighbor_rank, {k}) AS line",
        "base_id",
        "base",
        "neighbor_id",
        "neighbor",
    )


def _assign_synthetic_ids(
    pairs_df: DataFrame, num_pairs: int, num_synthetic: int, num_partitions: int
) -> DataFrame:
    """Assign ids 0 to ``num_synthetic - 1`` to the pairs round-robin, one output row per ``id``.

    A pair with many ids is split into chunks across several tasks, so the whole cluster is used
    even with only two frauds among billions of payments.
    """
    chunk_span = num_pairs * _ROWS_PER_CHUNK
    max_id = num_synthetic - 1
    chunk_starts = expr(f"explode(sequence(line, {max_id}L, {chunk_span}L))")
    chunks_df = pairs_df.filter(f"line <= {max_id}").withColumn("start", chunk_starts)
    if num_synthetic > chunk_span:
        chunks_df = chunks_df.repartition(num_partitions, "start")
    ids_sql = (
        f"sequence(start, least(start + {chunk_span - 1}L, {max_id}L), {num_pairs}L)"
    )
    return checkpoint(chunks_df).withColumn("id", expr(f"explode({ids_sql})"))


def _interpolation_sql(col_name: str, kind: str) -> str:
    """Build SQL that interpolates a feature from base to neighbour by ``gap``, preserving its type.

    The cast truncates for integer types.
    """
    base = f"base.{quoted(col_name)}"
    neighbor = f"neighbor.{quoted(col_name)}"
    value_sql = (
        f"CAST(double({base}) + gap * (double({neighbor}) - double({base})) AS {kind})"
    )
    if kind not in ("int", "float", "double"):
        # A double can't represent every card number exactly, so clamp to the parent rows' range.
        value_sql = f"least(greatest({value_sql}, least({base}, {neighbor})), greatest({base}, {neighbor}))"
    return f"{value_sql} AS {quoted(col_name)}"
