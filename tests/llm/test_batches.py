from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.batches import (
    WORD_AND_PUNCTUATION_CLASSES,
    TextBatch,
    slice_by_bytes,
)


@given(st.lists(st.text("aé. ", max_size=30), max_size=6))
@settings(deadline=None)
def test_tokens_respect_row_boundaries_and_map_one_to_one_to_hashes(texts):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    starts, ends, row_indices = batch.tokens(WORD_AND_PUNCTUATION_CLASSES)
    tokens = [batch.data[start:end].decode() for start, end in zip(starts, ends)]
    expected = [
        (index, token)
        for index, text in enumerate(texts)
        for token in re.findall(r"\w+|\.+", text)
    ]
    assert list(zip(row_indices, tokens)) == expected
    hashes = batch.hashes(starts, ends).tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_text():
    sizes = np.array([0, 3, 9, 40, 0, 1, 1, 25, 10])
    chunks = [
        sizes[row_slice]
        for row_slice in slice_by_bytes(
            pa.array(["x" * size for size in sizes]), limit=10
        )
    ]
    assert np.array_equal(np.concatenate(chunks), sizes) and all(
        chunk[1:].sum() < 10 for chunk in chunks
    )
