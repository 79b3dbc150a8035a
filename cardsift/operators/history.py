"""Merge a change feed into the payment history, keeping the latest row per payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from cardsift.functions.sql_text import quoted
from cardsift.operators.running import assign_sequential_ids
from cardsift.schemas import ROW_ID

PAYMENT_KEY = "trans_num"
# Prefer the latest sent_at, then the highest row id. History rows have no sent_at, so rank last.
RECENCY_COLUMNS = ("sent_at", ROW_ID)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls rank lowest.

    Spark keeps only each task's top row per key before the shuffle, so hot keys don't cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def merge_payments(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current``, returning each payment's latest row and ``outcome``.

    The outcome is 'inserted' if only the feed has the payment, 'kept' if only the current table
    does, and otherwise 'updated'. The selected row retains its ``sent_at`` and ``row_id``, so a
    stale message can't overwrite it in a later merge.

    Args:
        current: one row per payment, in the feed schema.
        updates: the latest message for each payment in the feed.
    """
    old_recency, new_recency = (
        ", ".join(f"{side}.{name}" for name in RECENCY_COLUMNS)
        for side in ("old", "new")
    )
    joined = (
        current.alias("old")
        .join(
            updates.alias("new"), expr(f"old.{PAYMENT_KEY} = new.{PAYMENT_KEY}"), "full"
        )
        .withColumn("feed_wins", expr(f"struct({new_recency}) > struct({old_recency})"))
    )
    return joined.selectExpr(
        *(
            f"IF(feed_wins, new.{c}, old.{c}) AS {c}"
            for c in map(quoted, current.columns)
        ),
        f"""CASE WHEN old.{PAYMENT_KEY} IS NULL THEN 'inserted'
                 WHEN new.{PAYMENT_KEY} IS NULL THEN 'kept'
                 ELSE 'updated' END AS outcome""",
    )


def get_unkeyed_payments(payments: DataFrame) -> DataFrame:
    """Return rows with a null payment key, tagged with a quarantine ``reason``."""
    unkeyed = payments.filter(f"{PAYMENT_KEY} IS NULL")
    return unkeyed.withColumn("reason", lit(f"missing {PAYMENT_KEY}"))


def get_keyed_payments(payments: DataFrame) -> DataFrame:
    """Return rows with a non-null payment key."""
    return payments.filter(f"{PAYMENT_KEY} IS NOT NULL")


def to_feed_schema(history: DataFrame) -> DataFrame:
    """Convert history to the feed schema, with a null ``sent_at`` so its rows rank as oldest."""
    return history.withColumn("sent_at", expr("CAST(NULL AS timestamp_ntz)"))


def apply_feed_to_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the training transactions: the latest row per payment, plus all unkeyed rows.

    Redelivered unkeyed messages are deduplicated. The two inputs have independent row ids, so ids
    are reassigned: history rows first, then feed rows.
    """
    history_rows = to_feed_schema(history).withColumn("from_feed", lit(False))
    feed_rows = feed.withColumn("from_feed", lit(True))
    latest = get_latest_per_key(
        get_keyed_payments(history_rows.unionByName(feed_rows)),
        [PAYMENT_KEY],
        RECENCY_COLUMNS,
    )
    unkeyed = get_unkeyed_payments(history_rows).unionByName(
        get_latest_per_key(get_unkeyed_payments(feed_rows), [ROW_ID], RECENCY_COLUMNS)
    )
    merged = latest.unionByName(unkeyed.drop("reason"))
    return assign_sequential_ids(merged, ROW_ID, ["from_feed", ROW_ID]).drop(
        "sent_at", "from_feed"
    )
