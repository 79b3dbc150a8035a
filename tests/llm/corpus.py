"""Helpers for building small test corpora. All prose, insults and corrupted text are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsift.llm.batches import arrow_schema
from cardsift.llm.texts import Texts
from cardsift.sources.tables import create_small_dataframe

SYLLABLES = {
    "aa": "ka ri to mu na se lo pi ve da".split(),
    "bb": "schü ung bräu keit zwo chen lich pfa erz öl".split(),
    "cc": "ми ра то ку не сло ва при да жи".split(),
}
INSULTS = [f"grobble{suffix}" for suffix in ("", "s", "ish", "face", "head", "wit")]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "it's  1234   o'clock\n\n\n  we'll\tgo \n",
    "no break   em　space\u0085 next   line\x1c \x00 nul",
    "naïve café 😀😀 日本語のテキスト。 <|endoftext|> é �",
    "#$%&*|<> !!! ... ",
    " " + "a" * 5_001,
    "same line\n" * 40,
]

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def words(num_words: int, seed: int, lang: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_prose(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate ``num_words`` words of text in sentences of about ten words."""
    rng = random.Random(seed)
    *leading_words, last_word = words(num_words, seed, lang)
    return " ".join(
        [
            *(word + "." * (rng.random() < 0.1) for word in leading_words),
            last_word + ".",
        ]
    )


def insert_insults(text: str, seed: int, num_insults: int = 4) -> str:
    """Return ``text`` with insults inserted at random positions."""
    rng, parts = random.Random(seed), text.split(" ")
    for _ in range(num_insults):
        parts.insert(rng.randrange(len(parts)), rng.choice(INSULTS))
    return " ".join(parts)


def make_low_quality_text(seed: int) -> str:
    """Generate all-caps, symbol-heavy or repetitive text, depending on the seed."""
    base_words = words(40 + seed % 60, seed)
    if seed % 3 == 2:
        return " ".join(word for word in base_words[:8] for _ in range(12))
    return "!! ".join(base_words).upper() if seed % 3 else "### ".join(base_words)


def make_text_batch(texts: Sequence[str | None]) -> Texts:
    """Wrap strings in the ``Texts`` batch format used inside Spark tasks."""
    return Texts.of(pa.array(texts, pa.string()))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Sequence = ()
) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    rows = zip(ids, texts, strict=True) if ids else enumerate(texts)
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def make_labelled_corpus(num_docs: int = 400) -> dict[str, list[tuple]]:
    """Generate labelled documents where every seventh is low quality and every fifth is toxic."""
    docs, labels = [], []
    for doc_id in range(num_docs):
        lang = list(SYLLABLES)[doc_id % 3]
        is_high_quality = doc_id % 7 > 0
        is_toxic = doc_id % 5 == 1
        text = (
            make_prose(40 + 7 * (doc_id % 30), doc_id, lang)
            if is_high_quality
            else make_low_quality_text(doc_id)
        )
        text = insert_insults(text, doc_id) if is_toxic else text
        docs.append(
            (doc_id, text, lang if is_high_quality else None, "made-up", len(text))
        )
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    return {"documents": docs, "labels": labels}


def write_corpus(corpus_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write the corpus tables to ``corpus_dir`` as Parquet. Omitted tables are written empty."""
    for table, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{table}.parquet"
        )
    return str(corpus_dir)


def run_duckdb_query(sql: str, corpus_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``corpus_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    return pa.table(connection.sql(sql))
