from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, sample_dir
from tillhouse.llm import repeated_passages
from tillhouse.llm.batches import TextBatch
from tillhouse.llm.corpus import read_table
from tillhouse.llm.minimizers import cut_pieces, recut_pieces
from tillhouse.llm.repeated_passages import (
    deduplicate_passages,
    find_repeated_passages,
    find_repeated_spans,
    remove_repeats,
    repeated_bytes,
)
from tillhouse.llm.suffix_array import SuffixArray


def brute_force_spans(
    rows: list[tuple], window_size: int, keep_first: bool
) -> dict[int, list[tuple[int, int]]]:
    texts = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}
    window_counts = Counter(
        hash(text[i : i + window_size])
        for text in texts.values()
        for i in range(len(text) - window_size + 1)
    )
    seen, spans = set(), {}
    for doc_id, text in texts.items():
        covered = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            window_hash = hash(text[start : start + window_size])
            if window_hash in seen if keep_first else window_counts[window_hash] > 1:
                covered[start : start + window_size] = b"x" * window_size
            seen.add(window_hash)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", covered)]
    return spans


def brute_force_passages(
    rows: list[tuple], min_words: int, keep_first: bool
) -> dict[int, list[tuple[int, int]]]:
    texts = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}
    ngram_spans = {}
    for doc_id, text in texts.items():
        word_matches = list(re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text))
        ngram_spans[doc_id] = [
            (first.start(), last.end())
            for first, last in zip(word_matches, word_matches[min_words - 1 :])
        ]
    ngram_counts = Counter(
        text[start:end]
        for doc_id, text in texts.items()
        for start, end in ngram_spans[doc_id]
    )
    seen, spans = set(), {}
    for doc_id, text in texts.items():
        covered = bytearray(len(text))
        for start, end in ngram_spans[doc_id]:
            if (
                text[start:end] in seen
                if keep_first
                else ngram_counts[text[start:end]] > 1
            ):
                covered[start:end] = b"x" * (end - start)
            seen.add(text[start:end])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", covered)]
    return spans


def spans_by_id(df, *args) -> dict:
    return {
        row.id_order: list(map(tuple, row.spans))
        for row in find_repeated_spans(df, *args).collect()
    }


def passages_by_id(df, *args) -> dict:
    return {
        row.id_order: list(map(tuple, row.spans))
        for row in find_repeated_passages(df, *args).collect()
    }


@given(st.text("ab", min_size=12, max_size=80), st.integers(1, 12))
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    suffixes = SuffixArray(text.encode(), starts, depth)
    assert [text[p : p + depth] for p in suffixes.positions] == sorted(
        text[p : p + depth] for p in starts
    )
    for position, factor, source in zip(
        suffixes.positions, *suffixes.longest_previous_factors()
    ):
        lengths = [
            n
            for n in range(1, depth + 1)
            if text.find(text[position : position + n]) < position
        ]
        assert factor == max(lengths, default=0)
        assert (
            not factor
            or source < position
            and text[source : source + factor] == text[position : position + factor]
        )


@pytest.mark.parametrize(("window", "gram"), [(40, 12), (9, 9), (1, 1)])
def test_pieces_cover_each_window_once_and_identical_windows_share_a_minimizer(
    window, gram
):
    texts = [
        generate_text(1, 9000).encode(),
        b"",
        b"a" * 700,
        b"short",
        generate_text(1, 50).encode(),
    ]
    seen, minimizers = Counter(), {}
    for block in cut_pieces(TextBatch.joining(texts), window, gram, seed=0):
        for doc_index, piece_start, num_windows, minimizer in zip(*block):
            assert 0 < num_windows <= window
            for start in range(piece_start, piece_start + num_windows):
                seen[doc_index, start] += 1
                assert (
                    minimizers.setdefault(
                        texts[doc_index][start : start + window], minimizer
                    )
                    == minimizer
                )
    assert seen == Counter(
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    )


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 60), generate_text(2, 20_000), "ab" * 900],
    ids=["short", "long", "periodic"],
)
def test_piece_boundaries_are_independent_of_batch_position(text):
    texts = [
        part.encode()
        for n in range(600_000 // len(text))
        for part in (text, generate_text(n, n % 9))
    ]
    pieces_by_doc = defaultdict(list)
    for block in cut_pieces(TextBatch.joining(texts), 60, 30, seed=0):
        for doc_index, *piece in zip(*block):
            pieces_by_doc[doc_index].append(piece)
    assert pieces_by_doc[0] and all(
        pieces_by_doc[doc_index] == pieces_by_doc[0]
        for doc_index in range(0, len(texts), 2)
    )


@given(st.text("abc", max_size=40), st.integers(0, 99))
@settings(deadline=None, max_examples=500)
def test_piece_with_unique_minimizer_has_no_duplicate_windows(text, seed):
    pieces = [
        piece
        for block in cut_pieces(TextBatch.joining([text.encode()]), 6, 2, seed)
        for piece in zip(*block)
    ]
    counts = Counter(minimizer for *_, minimizer in pieces)
    for _, piece_start, num_windows, minimizer in pieces:
        assert (
            counts[minimizer] > 1
            or len(
                {
                    text[piece_start + n : piece_start + n + 6]
                    for n in range(num_windows)
                }
            )
            == num_windows
        )


@pytest.mark.parametrize(
    ("window", "gram", "anchor"), [(40, 36, 12), (9, 9, 5), (1, 1, 1)]
)
def test_recut_pieces_cover_each_window_once_without_duplicates_within_a_piece(
    window, gram, anchor
):
    texts = [
        generate_text(1, 9000).encode(),
        b"",
        b"a" * 700,
        b"ab" * 90,
        b"short",
        generate_text(1, 50).encode(),
    ]
    seen, minimizers = Counter(), {}
    for block in recut_pieces(TextBatch.joining(texts), window, gram, anchor, seed=1):
        for doc_index, piece_start, num_windows, minimizer in zip(*block):
            seen.update(
                (doc_index, start)
                for start in range(piece_start, piece_start + num_windows)
            )
            distinct_windows = {
                texts[doc_index][start : start + window]
                for start in range(piece_start, piece_start + num_windows)
            }
            assert len(distinct_windows) == num_windows
            assert {
                minimizers.setdefault(window_bytes, minimizer)
                for window_bytes in distinct_windows
            } == {minimizer}
    assert seen == Counter(
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    )


def test_interior_recut_pieces_span_a_full_stride():
    text = generate_text(1, 500).encode()
    (block,) = cut_pieces(TextBatch.joining([text]), 400, 64, seed=0)
    for piece_start, num_windows in zip(block.starts, block.windows):
        (parts,) = recut_pieces(
            TextBatch.joining([text[piece_start : piece_start + num_windows + 399]]),
            400,
            384,
            64,
            seed=1,
        )
        assert parts.windows.sum() == num_windows and set(parts.windows[1:-1]) <= {17}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("shard_pieces", [1024, 16])
def test_spans_match_brute_force_even_when_hot_minimizers_are_split(
    spark, keep_first, shard_pieces
):
    rng = random.Random(5)
    passage = generate_text(0, 40)
    rows = [
        (
            n,
            generate_text(n, 15)
            + passage[rng.randrange(60) : -rng.randrange(1, 60)]
            + generate_text(-n, 9),
        )
        for n in range(1, 90)
    ]
    rows += [(100 + n, generate_text(99, 30)) for n in range(40)]
    rows += [(200, "a" * 500), (201, "xy" * 300), (202, generate_text(202, 400))]
    rows += [
        (203, "1" + "q" * 29 + "Z" * 30 + "2"),
        (204, "3" + "q" * 29 + "Z" * 30 + "4"),
        (205, None),
    ]
    rows += [
        (206, "5" + "r" * 30 + "Y" * 30 + "6"),
        (207, "7" + "r" * 30 + "Y" * 30 + "8"),
    ]
    expected = {
        doc_id: spans
        for doc_id, spans in brute_force_spans(rows, 60, keep_first).items()
        if spans
    }
    assert 204 not in expected and expected[207] == [(1, 61)]
    assert (
        spans_by_id(create_documents_df(spark, rows), 60, keep_first, shard_pieces)
        == expected
    )


def test_duplicate_rows_are_deduplicated_before_shard_search(spark, monkeypatch):
    original_search = repeated_passages._search_shards
    shard_sizes = []

    def search_spy(pieces, window):
        shard_sizes.extend(collect_multiset(pieces.select("shard")).values())
        return original_search(pieces, window)

    monkeypatch.setattr(repeated_passages, "_search_shards", search_spy)
    rows = [(1, generate_text(1, 30)), (2, generate_text(2, 30) + generate_text(1, 30))]
    assert spans_by_id(
        create_documents_df(spark, rows + rows[1:] * 2000), 60, False, 64
    ) == brute_force_spans(rows, 60, False)
    assert max(shard_sizes) <= 64


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 60)[:150]
    assert (
        spans_by_id(
            create_documents_df(spark, [(1, text[:75]), (2, text[75:]), (3, text)], 1),
            100,
        )
        == {}
    )


def test_finds_repeats_at_end_of_very_long_text(spark):
    suffix = generate_text(2, 100)
    rows = [
        (1, suffix),
        (2, generate_text(3, 150_000) + "#" + suffix),
        (3, "na " * 400_000),
    ]
    size = len(rows[1][1].encode())
    assert spans_by_id(create_documents_df(spark, rows)) == {
        2: [(size - len(suffix.encode()), size)],
        3: [(3, 1_200_000)],
    }


def test_deduplication_preserves_first_occurrence_utf8_boundaries_and_schema(spark):
    passage = generate_text(1, 80)
    rows = [
        (1, f"é{passage}è"),
        (2, f"before ĩ{passage}ê after"),
        (3, f" {passage}"),
        *edge_case_rows(),
    ]
    corpus = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = deduplicate_passages(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [rows[0], (2, "before ĩê after"), *edge_case_rows()]
    )


def test_remove_repeats_preserves_edge_case_rows_and_handles_empty_input(spark):
    result = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        keep_first=False,
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    assert collect_multiset(result) == Counter(
        (doc_id, len(text), (), text) for doc_id, text in encoded
    )
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_reports_repeats_over_fifty_words_even_below_removal_threshold(spark, tmp_path):
    # Synthetic passage: 51 words, 152 bytes.
    passage = " ".join(map(str, range(10, 61)))
    rows = [
        (1, generate_text(1, 70) + passage),
        (2, f"é ({passage}) {generate_text(2, 70)}"),
        (3, passage[:-3]),
        (4, f"{passage}0"),
    ]
    rows += [
        (5, passage[:75]),
        (6, passage[75:]),
        (7, passage.replace("30 ", "30,")),
        *edge_case_rows(),
    ]
    create_documents_df(spark, rows, 1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_bytes", "n_passages"
    )
    assert collect_multiset(result) == Counter(
        [(1, 0, 152, 1), (2, 0, 152, 1), *((doc_id, 0, 0, 0) for doc_id, _ in rows[2:])]
    )


@pytest.mark.parametrize(
    ("words", "keep_first", "shard_pieces"),
    [(12, True, 16), (12, False, 16), (2, True, 1024)],
)
def test_passages_match_brute_force_even_when_hot_minimizers_are_split(
    spark, words, keep_first, shard_pieces
):
    rng = random.Random(6)
    passage = generate_text(0, 40)
    rows = [
        (
            n,
            generate_text(n, 15)
            + passage[rng.randrange(60) : -rng.randrange(1, 60)]
            + generate_text(-n, 9),
        )
        for n in range(1, 90)
    ]
    rows += [(100 + n, generate_text(99, 30)) for n in range(40)]
    rows += [
        (200, "a " * 500),
        (201, "x, y " * 300),
        (202, generate_text(202, 70_000) + passage),
        (203, None),
        (204, "?!"),
    ]
    rows += [
        (300 + n, "b c d e f g" + "-" * (n // 2 + 1) + "h i j k l m") for n in range(61)
    ]
    expected = {
        doc_id: spans
        for doc_id, spans in brute_force_passages(rows, words, keep_first).items()
        if spans
    }
    assert (
        passages_by_id(
            create_documents_df(spark, rows + rows[-1:]),
            words,
            keep_first,
            shard_pieces,
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "?!"), (3, "?!")], [(1, "word"), (2, "word")]]
)
def test_texts_below_minimum_word_count_have_no_passages(spark, rows):
    assert passages_by_id(create_documents_df(spark, rows, 1), 2, False) == {}


def test_sample_corpus_matches_brute_force(spark):
    rows = list(
        map(
            tuple,
            read_table(spark, sample_dir("sf0.001"), "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    spans = brute_force_spans(rows, 400, keep_first=False)
    expected = Counter()
    passages = brute_force_passages(rows, 51, keep_first=False)
    for doc_id, text in rows:
        data, boundaries = text.encode(), [
            0,
            *(offset for span in spans[doc_id] for offset in span),
            None,
        ]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        removal_stats = (
            len(data),
            len(data) - len(retained_bytes),
            len(spans[doc_id]),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        expected[
            (
                doc_id,
                *removal_stats,
                sum(end - start for start, end in passages[doc_id]),
                len(passages[doc_id]),
            )
        ] += 1
    assert (
        any(spans.values())
        and collect_multiset(repeated_bytes(spark, sample_dir("sf0.001"))) == expected
    )
