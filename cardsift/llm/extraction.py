"""Main-text extraction from HTML: a linear-chain CRF over DOM leaf blocks, decoded by Viterbi."""

from collections.abc import Iterable, Iterator
from itertools import compress
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, xxhash64

from cardsift.llm.batches import (
    Columns,
    arrow_schema,
    map_texts,
    sanitize_utf8,
    with_struct_fields,
)
from cardsift.llm.block_features import extract_block_features
from cardsift.llm.crf import LinearChainCRF, LabelledSequences, fit_crf
from cardsift.llm.html_blocks import ARTICLE, HEADING, Page, parse_page
from cardsift.llm.page_layouts import generate_synthetic_page
from cardsift.llm.sampling import bounded_sample
from cardsift.llm.texts import Texts
from cardsift.sources.workspace import materialize

# For training only, pages are split into sequences of at most this many blocks.
_MAX_SEQUENCE_BLOCKS = 64
# With fewer distinct words, a synthetic page's article and boilerplate would share blocks.
_MIN_VOCABULARY = 30
_SEQUENCE_SCHEMA = "draw long, features array<array<string>>, labels array<boolean>"


def fit_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    *,
    max_pages: int = 600,
    layouts: int = 1200,
) -> LinearChainCRF:
    """Train the extractor on labelled pages in the ``html`` column, ignoring duplicates.

    Args:
        label_col: a column with each page's main text, one block per line. If omitted or null,
            labels are derived from the markup of pages that have an ``article`` element.
        max_pages: the maximum sample size. Executors parse the sample, and the features of at most
            ``2 * (max_pages + layouts)`` sequences of 64 blocks are collected to the driver.
        layouts: the approximate number of synthetic pages to generate from the sample's words.
    """
    main_text = sanitize_utf8(label_col) if label_col else lit(None).cast("string")
    keyed_df = pages.filter(octet_length("html") > 0).select(
        xxhash64("html").alias("key"),
        sanitize_utf8("html").alias("html"),
        main_text.alias("main"),
    )
    sample_df = materialize(
        bounded_sample(keyed_df, "key", max_pages), "labelled-pages"
    )
    layouts_per_page = -(-layouts // max(sample_df.count(), 1))
    schema = arrow_schema(_SEQUENCE_SCHEMA)

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_generate_training_sequences(row, layouts_per_page)), schema
                )

    partitioned_df = sample_df.repartition(
        sample_df.sparkSession.sparkContext.defaultParallelism, "key"
    )
    sequences_df = (
        partitioned_df.mapInArrow(build_sequences, _SEQUENCE_SCHEMA)
        .orderBy("draw")
        .limit(2 * (max_pages + layouts))
    )
    table = sequences_df.toArrow()
    return fit_crf(
        LabelledSequences(
            *(table[name].combine_chunks() for name in ("features", "labels"))
        )
    )


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, separator: str = " "
) -> DataFrame:
    """Add ``text``: the blocks of the full ``html`` that the model classifies as main content.

    Character references are decoded, whitespace within a block is collapsed, and the blocks are
    joined in page order by ``separator``. A null or empty page yields an empty string. Rows are
    not shuffled or deduplicated. A model trained on no pages keeps all visible text.
    """

    def extract_page_text(html: str) -> str:
        page = parse_page(html)
        content_blocks = compress(
            page.blocks, model.decode(extract_block_features(page))
        )
        return separator.join(block.text for block in content_blocks)

    def extract_batch(texts: Texts) -> Columns:
        return {"text": list(map(extract_page_text, texts.strings().to_pylist()))}

    return with_struct_fields(
        pages, map_texts(extract_batch, "text string", source="html")
    )


def _generate_training_sequences(row: dict, num_layouts: int) -> Iterator[dict]:
    """Yield labelled sequences for a page and its synthetic variants, with random sort keys."""
    rng = Random(row["key"])
    page = parse_page(row["html"])
    labelled_pages = []
    if row["main"] is not None:
        labelled_pages.append((page, _labels_by_text(page, row["main"].split("\n"))))
    elif any(labels := _labels_by_markup(page)):
        labelled_pages.append((page, labels))
    words = [
        word for block in page.blocks for word in block.text.split() if len(word) <= 40
    ]
    if len(set(words)) >= _MIN_VOCABULARY:
        for _ in range(num_layouts):
            html, main_blocks = generate_synthetic_page(words, rng.getrandbits(63))
            synthetic_page = parse_page(html)
            labelled_pages.append(
                (synthetic_page, _labels_by_text(synthetic_page, main_blocks))
            )
    for training_page, labels in labelled_pages:
        features = extract_block_features(training_page)
        for start in range(0, len(labels), _MAX_SEQUENCE_BLOCKS):
            chunk = slice(start, start + _MAX_SEQUENCE_BLOCKS)
            sort_key = rng.getrandbits(63)
            yield {
                "draw": sort_key,
                "features": features[chunk],
                "labels": labels[chunk],
            }


def _labels_by_text(page: Page, main_blocks: Iterable[str]) -> list[bool]:
    main_texts = {" ".join(block.split()) for block in main_blocks}
    return [block.text in main_texts for block in page.blocks]


def _labels_by_markup(page: Page) -> list[bool]:
    """Label non-boilerplate ``article`` blocks as content. In its header, only headings count."""
    elements = [block.element for block in page.blocks]
    if not any(element.zone == ARTICLE for element in elements):
        return []
    return [
        e.zone == ARTICLE or (e.zone == HEADING and e.tag in ("h1", "h2"))
        for e in elements
    ]
