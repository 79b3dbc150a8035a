"""Salted joins between rows and their group's aggregates, for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

# Number of salt values per key, one for each bit of a long.
_NUM_SALTS = 64


def salt_expr(*columns: Column | str) -> Column:
    """Return a salt for a skewed join key, hashed from columns that vary within the key."""
    return pmod(xxhash64(*columns), lit(_NUM_SALTS)).cast("int")


def salt_bitmask() -> Column:
    """Aggregate a group's salt values (``lane``) into a bitmask (``lanes``)."""
    return F.expr("bit_or(shiftleft(1L, lane))").alias("lanes")


def replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its ``lanes`` bitmask, so rare keys get few copies."""
    exploded = groups.withColumn("lane", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
    return exploded.filter("bit_get(lanes, lane) = 1").drop("lanes")


def add_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    Rows are partially aggregated before the shuffle, and the results are joined back on the keys
    and a salt. Keys must not be null.

    Args:
        salt_by: a column that varies within a group, used to derive the salt.
        having: a filter on the aggregates. Rows of groups that fail it are dropped.
    """
    salted = df.withColumn("lane", salt_expr(salt_by))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(*keys).agg(salt_bitmask(), *agg_exprs)
    if having is not None:
        groups = groups.filter(having)
    return salted.join(replicate_per_salt(groups), [*keys, "lane"]).drop("lane")
