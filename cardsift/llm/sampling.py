"""Deterministic, bounded-size training samples that are independent of input partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    create_map,
    lit,
    row_number,
    struct,
    xxhash64,
)

# Maximum number of distinct values in the stratification column.
MAX_STRATA = 500


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, by: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct ``key`` values, per value of ``by`` if given.

    Selects the rows with the lowest key hashes. A first pass estimates the distinct key counts, so
    a simple filter can discard nearly all other rows before they are shuffled or sorted.

    Raises:
        ValueError: if ``by`` has more than :data:`MAX_STRATA` distinct values.
    """
    stratum = xxhash64(by) if by else col(key).isNull().cast("long")
    df = df.filter(col(key).isNotNull())
    sizes = (
        df.groupBy(stratum)
        .agg(approx_count_distinct(key))
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(sizes) > MAX_STRATA:
        raise ValueError(f"{by} has more than {MAX_STRATA} values")
    if not sizes:
        return df
    # Oversample to allow for approximate count error and sampling variance.
    fractions = create_map(
        *(
            lit(x)
            for value, size in sizes
            for x in (value, (1.25 * max_rows + 20) / max(size, 1))
        )
    )
    uniform_hash = xxhash64(key, lit("sample")) / 2.0**64 + 0.5
    deduplicated = (
        df.filter(uniform_hash <= fractions[stratum])
        .groupBy(key)
        .agg(F.min(struct(*df.columns)).alias("row"))
        .select("row.*")
    )
    rank = row_number().over(Window.partitionBy(stratum).orderBy(uniform_hash, key))
    return (
        deduplicated.withColumn("_place", rank)
        .filter(col("_place") <= max_rows)
        .drop("_place")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` ids without shuffling text.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. Only the
    sampled ids are broadcast. Duplicate rows of a sampled document are preserved.
    """
    label = col(label_col).cast("double")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = bounded_sample(consistent_labels, "doc_id", max_docs).selectExpr(
        "doc_id", "int(label) AS label"
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
