"""Pipeline that converts raw documents into packed training sequences.

The two filters run first because they need no shuffle and reduce the input to stages that do.
Near-duplicate removal precedes substring deduplication, which would otherwise leave fragments of
the duplicate documents behind.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality_classifier", stages.drop_low_quality),
    ("near_dedup", stages.keep_one_per_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    return stages.run_stages(spark, sf_dir, STAGES)
