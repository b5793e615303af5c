"""Tests for quality ranking, evaluated on held-out labels. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from deedmill.llm import quality, queries
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, make_low_quality_text, make_prose

DOCUMENT_ROWS = [
    (doc_id, make_low_quality_text(doc_id) if doc_id % 4 == 0 else make_prose(doc_id))
    for doc_id in range(80)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(48)]


def _fit_quality_model(spark, labels, **options) -> quality.QualityModel:
    labels_df = spark.createDataFrame(corpora.build_labels_table(labels))
    return quality.fit_quality(
        create_documents_df(spark, DOCUMENT_ROWS + DOCUMENT_ROWS[:3]),
        labels_df,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    return _fit_quality_model(
        spark, [*LABELS, (0, 1), (50, None), (None, 0), (999, 0)], max_examples=40
    )


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_every_document_gets_score_and_prediction(spark, corpus, corpus_texts):
    scored_rows = queries.quality_classifier(spark, corpus).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(corpus_texts)
    for doc_id, held_out, score, predicted in scored_rows:
        assert (
            held_out == _is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )


def test_predicts_held_out_labels_accurately(spark, sample_dir):
    labels = dict(corpora.read_pairs(sample_dir, "labels"))
    scored_rows = (
        queries.quality_classifier(spark, sample_dir).filter("held_out").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if labels.get(row.doc_id) == label
        ]
        assert len(is_correct) > 5 and np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, label ^ _is_held_out(doc_id)) for doc_id, label in LABELS
    ]
    corpus_dirs = [
        corpora.write_corpus(
            tmp_path_factory.mktemp("labelled"), DOCUMENT_ROWS, labels=labels
        )
        for labels in (LABELS, flipped_labels)
    ]
    assert_same_rows(
        *[queries.quality_classifier(spark, corpus_dir) for corpus_dir in corpus_dirs]
    )


def test_fit_preferences_recovers_weights_from_noisy_pairs():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.logistic(size=20_000) < feature_diffs @ true_weights
    fitted_weights = quality.fit_preferences(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_drops_low_quality_rows_and_preserves_columns(spark, model):
    clean_rows = [
        *[row for row in DOCUMENT_ROWS if row[0] % 4],
        DOCUMENT_ROWS[1],
        (None, make_prose("no id")),
    ]
    filtered_df = quality.drop_low_quality(
        create_documents_df(spark, clean_rows + DOCUMENT_ROWS[::4]), model
    )
    assert_same_rows(filtered_df, create_documents_df(spark, clean_rows))


def test_clean_corpus_is_fully_accepted(spark, model):
    docs = create_documents_df(spark, [row for row in DOCUMENT_ROWS if row[0] % 4])
    assert quality.score_quality(docs, model).filter("NOT accepted").isEmpty()


def test_rejects_bottom_quantile_without_splitting_ties(spark, model):
    docs = create_documents_df(
        spark, [(doc_id, make_prose(doc_id // 2)) for doc_id in range(40)]
    )
    scored_rows = (
        quality.score_quality(docs, model, reject_share=0.31).orderBy("score").collect()
    )
    assert [row.accepted for row in scored_rows] == [False] * 12 + [True] * 28


def test_single_class_labels_reject_nothing(spark):
    scored_df = quality.score_quality(
        create_documents_df(spark, DOCUMENT_ROWS),
        _fit_quality_model(spark, [(0, 0), (4, 0)]),
    )
    assert scored_df.filter("NOT accepted").isEmpty()


def _fit_ranking_model(spark, preference_pairs, **options) -> quality.QualityModel:
    preferences_df = spark.createDataFrame(
        preference_pairs, "winner_id bigint, loser_id bigint"
    )
    return quality.fit_ranking(
        create_documents_df(spark, DOCUMENT_ROWS + DOCUMENT_ROWS[:3]),
        preferences_df,
        **options,
    )


def test_pairwise_ranking_generalizes_to_unseen_documents(spark):
    preference_pairs = [
        (loser_id + offset, loser_id)
        for loser_id in range(0, 48, 4)
        for offset in (1, 2, 3)
    ]
    ranking_model = _fit_ranking_model(
        spark, [*preference_pairs, (0, 1), (None, 4), (999, 4)], max_pairs=30
    )
    filtered_df = quality.drop_low_quality(
        create_documents_df(spark, DOCUMENT_ROWS[48:]), ranking_model, reject_share=0.25
    )
    assert_same_rows(
        filtered_df,
        create_documents_df(spark, [row for row in DOCUMENT_ROWS[48:] if row[0] % 4]),
    )


def test_strength_difference_matches_log_odds_of_conflicting_preferences(spark):
    ranking_model = _fit_ranking_model(spark, [(0, 1)] * 300 + [(1, 0)] * 100)
    scored_df = quality.score_quality(
        create_documents_df(spark, DOCUMENT_ROWS[:2]), ranking_model
    ).orderBy("doc_id")
    first, second = scored_df.collect()
    assert np.exp(first.strength - second.strength) == pytest.approx(3, rel=0.01)
    assert first.accepted and second.accepted


def test_invalid_pairs_produce_zero_weights(spark):
    assert not _fit_ranking_model(
        spark, [(1, 1), (None, 0), (1, None), (999, 0)]
    ).weights.any()
