from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from unittest.mock import DEFAULT, patch

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.runs import capture_write_plans
from tests.support import create_df, sample_dir
from tillhouse.llm import language_models
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language_models import (
    cross_entropy_differences,
    fit_matched_models,
    score_cross_entropy,
)
from tillhouse.llm.training import in_fold

END, UNKNOWN = "<end>", "<unknown>"


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", text or ""),
        END,
    ]


class ReferenceBigramModel:
    def __init__(self, rows: list[tuple], vocabulary: set[str]) -> None:
        self.vocabulary = vocabulary
        self.pairs = Counter(
            bigram for _, text in rows for bigram in self.bigrams(text)
        )
        self.words = Counter(word for _, word in self.pairs.elements())
        self.followers = Counter(context for context, _ in self.pairs)
        self.smoothed_total = self.words.total() + len(vocabulary) + 1

    def bigrams(self, text: str | None) -> list[tuple[str, str]]:
        return list(
            pairwise(
                token if token in self.vocabulary else UNKNOWN
                for token in [END, *tokens(text)]
            )
        )

    def probability(self, context: str, word: str) -> float:
        unigram_prob = (self.words[word] + 1) / self.smoothed_total
        if not self.words[context]:
            return unigram_prob
        return (
            max(self.pairs[context, word] - 1, 0)
            + self.followers[context] * unigram_prob
        ) / self.words[context]

    def loss(self, text: str | None) -> float:
        return -sum(
            math.log(self.probability(*bigram)) for bigram in self.bigrams(text)
        ) / len(tokens(text))


def test_losses_match_reference_models_across_broadcast_limits(spark):
    target = [(n, generate_text(n, 200, vocabulary=40)) for n in range(10)]
    rows = [
        *target,
        *((n, generate_text(n, 150, vocabulary=300)) for n in range(10, 30)),
        (30, generate_text(30, 90_000, 60)),
    ]
    rows += edge_case_rows()
    token_counts = [
        Counter(token for _, text in corpus for token in tokens(text))
        for corpus in (target, rows)
    ]
    vocabulary = {
        token
        for counts in token_counts
        for token, n in counts.items()
        if n >= max(2, 1e-4 * counts.total())
    }
    reference_models = [
        ReferenceBigramModel(corpus, vocabulary) for corpus in (target, rows)
    ]
    assert sum(
        reference_models[0].probability(".", word) for word in [*vocabulary, UNKNOWN]
    ) == pytest.approx(1)
    expected = sorted(
        (n or 0, len(tokens(text)), *(model.loss(text) for model in reference_models))
        for n, text in rows
    )

    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    models = fit_matched_models(
        create_documents_df(spark, target), docs_df, min_share=1e-4
    )
    for max_broadcast in (0, 200, 10**6):
        scored = score_cross_entropy(docs_df, models, max_broadcast).collect()
        actual = sorted(
            (row.doc_id or 0, row.n_tokens, row.target_loss, row.background_loss)
            for row in scored
        )
        assert actual == [pytest.approx(row, rel=1e-5) for row in expected]
        assert all(row.score == row.target_loss - row.background_loss for row in scored)


def assert_losses_match_reference(
    scored_df, rows: list[tuple], corpora: list[list[tuple]]
) -> None:
    token_counts = [
        Counter(token for _, text in corpus for token in tokens(text))
        for corpus in corpora
    ]
    vocabulary = {
        token for counts in token_counts for token, n in counts.items() if n >= 2
    }
    reference_models = [ReferenceBigramModel(corpus, vocabulary) for corpus in corpora]
    expected = sorted(
        (n or 0, len(tokens(text)), *(model.loss(text) for model in reference_models))
        for n, text in rows
    )
    actual = sorted(
        (row.doc_id or 0, row.n_tokens, row.target_loss, row.background_loss)
        for row in scored_df.collect()
    )
    assert actual == [pytest.approx(row, rel=1e-5) for row in expected]


def test_word_seen_twice_stays_in_vocabulary_of_large_corpus(spark):
    target = [(1, "a b a b")]
    background = [
        *target,
        (2, "scarce a scarce once"),
        *((n, "a b " * 110_000) for n in range(3, 13)),
    ]
    models = fit_matched_models(
        create_documents_df(spark, target), create_documents_df(spark, background)
    )
    rows = [(1, "a scarce"), (2, "a unseen")]
    assert_losses_match_reference(
        score_cross_entropy(create_documents_df(spark, rows), models),
        rows,
        [target, background],
    )


@pytest.mark.parametrize(("max_broadcast", "join_threshold"), [(0, "10m"), (60, "-1")])
def test_joining_tokens_beyond_broadcast_limit_preserves_losses(
    spark, max_broadcast, join_threshold
):
    target = [
        (n, generate_text(n, 200, vocabulary=40 if n % 2 else 900)) for n in range(10)
    ]
    background = [
        *target,
        *((n, generate_text(n % 25, 150, vocabulary=2000)) for n in range(10, 40)),
        *edge_case_rows(),
    ]
    rows = [*background, (50, generate_text(50, 300, vocabulary=9000))]
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, join_threshold)
    try:
        models = fit_matched_models(
            create_documents_df(spark, target),
            create_documents_df(spark, background),
            max_broadcast=max_broadcast,
        )
        scored_df = score_cross_entropy(
            create_documents_df(spark, rows), models, max_broadcast
        )
    finally:
        spark.conf.set(conf_key, original_threshold)
    assert len(models.head) <= max_broadcast < models.tokens.count()
    assert_losses_match_reference(scored_df, rows, [target, background])


def test_empty_corpora_produce_identical_models_and_no_scores(spark):
    empty_df = create_documents_df(spark, [])
    models = fit_matched_models(empty_df, empty_df)
    assert score_cross_entropy(empty_df, models).isEmpty()
    assert (
        score_cross_entropy(create_documents_df(spark, [(1, "any text")]), models)
        .first()
        .score
        == 0
    )


def test_target_corpus_includes_all_documents_labelled_high_quality(spark, tmp_path):
    rows = [(n, generate_text(n, 120, vocabulary=150)) for n in range(16)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_df(
        spark, [(n, int(n < 10)) for n, _ in rows], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_losses_match_reference(
        cross_entropy_differences(spark, str(tmp_path)), rows, [rows[:10], rows]
    )


def shuffled_bytes(plan) -> int:
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(n)) for n in range(plan.children().size())
    )


def test_target_selection_does_not_shuffle_text_when_labels_exceed_broadcast_threshold(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(n, generate_text(n, 600)) for n in range(90)]
    create_documents_df(session, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_df(
        session, [(n, int(n % 3 == 0)) for n, _ in rows], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    with patch.multiple(
        language_models, fit_matched_models=DEFAULT, score_cross_entropy=DEFAULT
    ) as mocks:
        cross_entropy_differences(session, str(tmp_path))
    target_df = mocks["fit_matched_models"].call_args.args[0]
    assert sorted((row.doc_id, row.text) for row in target_df.collect()) == rows[::3]
    assert (
        shuffled_bytes(target_df._jdf.queryExecution().executedPlan())
        < sum(len(text) for _, text in rows) / 10
    )


def test_held_out_high_quality_documents_score_better_than_low_quality(spark, tmp_path):
    is_held_out = in_fold(2, 1)
    read_table(spark, sample_dir("sf0.01"), "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, sample_dir("sf0.01"), "labels").filter(
        ~is_held_out
    ).write.parquet(f"{tmp_path}/labels.parquet")
    scored_df = cross_entropy_differences(spark, str(tmp_path)).filter(is_held_out)
    rows = scored_df.join(
        read_table(spark, sample_dir("sf0.01"), "labels"), "doc_id"
    ).collect()
    pos_scores, neg_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert (
        sum(a < b for a in pos_scores for b in neg_scores)
        / (len(pos_scores) * len(neg_scores))
        > 0.9
    )


def test_multi_pass_bigram_counts_and_joins_preserve_losses(spark):
    session = spark.newSession()
    plans = capture_write_plans(session)
    rows = [(n, generate_text(n, 200, vocabulary=40)) for n in range(6)]
    models = fit_matched_models(
        create_documents_df(session, rows[:3]), create_documents_df(session, rows)
    )
    assert sum(bool(re.search(r"count_keys\(.*\[context#", plan)) for plan in plans) > 1
    assert_losses_match_reference(
        score_cross_entropy(create_documents_df(session, rows), models, 0),
        rows,
        [rows[:3], rows],
    )
    assert sum("explode(rare" in plan for plan in plans) > 1
