"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_tuples
from tillhouse.specs import spec_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row id_order content_hash words position size score label fingerprint spans copies n_rows _salt".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = [".\n", ". ", ". ", *" " * 25]
    return "".join(
        make_word(rng.randrange(vocabulary)) + rng.choice(separators)
        for _ in range(num_words)
    )


def make_word(word_id: int) -> str:
    syllables = ["ka", "lo", "mi", "né", "pu", "ra", "si", "tö", "vu", "ze"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, source])` rows."""
    records = [
        (i, text, "en", rest[0] if rest else "web", text and len(text) or None)
        for i, text, *rest in rows
    ]
    return create_df(spark, records, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows with null and empty texts, null ids, a duplicate, one id with two texts, and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (None, generate_text(9004, 90)),
        (None, None),
        (9005, generate_text(9005, 120)),
        (9005, generate_text(9005, 120)),
        (9006, generate_text(9006, 80)),
        (9006, generate_text(9007, 80)),
        (-9008, "ÀÉ İ ß \x00 😀😀  x y\r\nZ"),
    ]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def assert_matches_sql(
    result_df: DataFrame, spec_name: str, data_dir: str, *tables: str
) -> None:
    connection = duckdb.connect()
    for table in tables:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    expected = connection.execute(spec_sql(spec_name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_tuples(result_df), expected.fetchall())
