"""Queries that run each operator on a full corpus table, some with equivalent DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.llm import bpe, quality_rules
from cardsift.llm.extraction import extract_main_text, fit_extractor
from cardsift.llm.language import fit_dictionaries, identify_language
from cardsift.llm.minhash import SimilarityConfig
from cardsift.llm.near_duplicates import near_duplicate_groups
from cardsift.llm.quality_model import fit_quality, score_quality
from cardsift.llm.search import quantize, top_k
from cardsift.llm.sentence_spans import remove_duplicate_spans
from cardsift.llm.stages import pack_sequences
from cardsift.llm.tables import in_fold, load, repartition_if_needed
from cardsift.llm.toxicity import fit_toxicity, score_toxicity
from cardsift.llm.vocabulary import resolve_tokenizer_path
from cardsift.sources.workspace import new_scratch_path


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to 1,024-token sequences using the most compact packing found."""
    return pack_sequences(spark, load(spark, data_dir, "documents"), data_dir)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.round_trip(
        repartition_if_needed(load(spark, data_dir, "documents")), ranks
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th id's top 20 neighbours by inner product, with vectors quantized to 1/64."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and its results under the base and current policies."""
    docs = repartition_if_needed(load(spark, data_dir, "documents"))
    ledger = quality_rules.write_ledger(docs, new_scratch_path(spark, "ledger"))
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    return quality_rules.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already occur earlier in the corpus."""
    cleaned = remove_duplicate_spans(
        repartition_if_needed(
            load(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return cleaned.selectExpr(
        "doc_id", "text", "size(removed) AS n_passages_removed", "n_chars_removed"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard threshold on 3-word shingles."""
    docs = repartition_if_needed(load(spark, data_dir, "documents"))
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=3, percent=85))


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT b, other FROM reached JOIN links ON doc_id = a WHERE other < b
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    ``lang_pred`` is always the top prediction; ``accepted_lang`` is ``und`` if the margin is small.
    """
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    return identify_language(
        repartition_if_needed(docs), fit_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        *("score", "margin", "accepted_lang"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    forest = fit_quality(docs, load(spark, data_dir, "labels").filter(~held_out))
    scored = score_quality(repartition_if_needed(docs), forest)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text with a model trained on pages labelled by their markup."""
    pages = load(spark, data_dir, "pages")
    extracted = extract_main_text(
        repartition_if_needed(pages, "page_id"), fit_extractor(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(repartition_if_needed(docs), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_passages"
    )
