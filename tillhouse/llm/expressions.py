"""Column expressions for tokenizing text and working with arrays."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import key_columns, text_or_empty

# All ASCII characters except digits and lowercase letters.
WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding re-evaluation at each use in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII letters only."""
    tokens = F.split(
        F.translate(text, ascii_uppercase, ascii_lowercase), WORD_SEPARATORS
    )
    return F.filter(tokens, lambda token: token != "")


def explode_word_positions(documents: DataFrame) -> DataFrame:
    """Return one row per word with `KEY`, doc_id, the document's `words`, `n_words` and the 0-based `position`.

    A document with no words still gets a row at position 0. Codegen shares the `words` array across a document's
    rows, so filter the rows and drop that column before any shuffle.
    """
    tokenized = documents.select(
        *key_columns(), "doc_id", tokenize_words(text_or_empty()).alias("words")
    )
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    return tokenized.withColumn("position", F.explode_outer(positions)).withColumn(
        "n_words", F.size("words").cast("long")
    )


def array_or_empty(array_col: Column | str) -> Column:
    """Return the array column with nulls replaced by empty arrays."""
    return F.coalesce(array_col, F.array())


def total(array_col: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(array_col, F.lit(0).cast("long"), lambda acc, x: acc + x)


def concat_sorted_distinct(array_col: Column) -> Column:
    """Deduplicate and sort an array of strings, then join them with commas."""
    return F.array_join(F.sort_array(F.array_distinct(array_col)), ",")
