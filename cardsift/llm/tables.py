"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

``documents`` has doc_id, text, lang, source and n_chars. ``labels`` has doc_id, quality and toxic
for a subset of documents. ``pages`` has page_id, url and html. ``embeddings`` has vec_id and
embedding.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_if_needed(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a freshly read DataFrame by ``key`` if it has too few partitions for the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
