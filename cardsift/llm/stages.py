"""Pipeline stages from raw documents to packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. Models are
fitted on that directory's ``documents`` and ``labels``. Every stage except the last preserves its
input columns, regardless of their names. Empty input produces empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, struct, when

from cardsift.llm.near_duplicates import drop_near_duplicates
from cardsift.llm.packing import tokenize_and_split, pack
from cardsift.llm.quality_model import fit_quality, score_quality
from cardsift.llm.sentence_spans import remove_duplicate_spans
from cardsift.llm.tables import load, repartition_if_needed
from cardsift.llm.toxicity import fit_toxicity, score_toxicity
from cardsift.llm.vocabulary import resolve_tokenizer_path
from cardsift.sources.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Tokenizer file and end-of-document token id for the training sequences.
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Apply named stages to ``documents``, materializing each result as Parquet."""
    docs = load(spark, data_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model.

    Null and empty texts are kept. Duplicate rows get the same prediction.
    """
    model = fit_toxicity(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )
    return (
        score_toxicity(_nest_original_row(docs), model)
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model.

    Null texts are treated as empty. Duplicate rows get the same prediction.
    """
    model = fit_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )
    return (
        score_quality(_nest_original_row(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked at 80% similarity of their 5-word shingles. Texts without words are all
    kept, and duplicate rows are kept once.
    """
    return drop_near_duplicates(repartition_if_needed(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents left with no words.

    Texts that were already null or empty are unchanged. Duplicate rows get the same result.
    """
    # The text is also a top-level column, so clear the nested copy until after deduplication.
    row_without_text = col("row").withField("text", lit(""))
    deduped_df = remove_duplicate_spans(
        _nest_original_row(docs).withColumn("row", row_without_text)
    )
    is_modified = col("n_chars_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the chunks with their checksums.

    A null or empty text is encoded as just the end-of-document token.
    """
    chunks_df = tokenize_and_split(
        repartition_if_needed(docs), resolve_tokenizer_path(TOKENIZER), END_ID
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects inputs from name collisions."""
    return repartition_if_needed(docs).select(
        "doc_id", "text", struct("*").alias("row")
    )
