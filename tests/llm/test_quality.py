"""The low-quality texts here are generated by corrupting synthetic prose."""

import random
from functools import partial

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.made_up import documents, make_edge_case_documents, generate_text
from tests.made_up import table
from wellwarden.llm import quality

CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: " ".join(f"{word} {len(word) * 1234}" for word in words),
]


def generate_web_texts(seed, quality_labels):
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in quality_labels]
    return [
        text if is_good else rng.choice(CORRUPTIONS)(text.split())
        for text, is_good in zip(texts, quality_labels)
    ]


def compute_statistics_matrix(texts):
    return np.stack([quality.text_statistics(text.encode()) for text in texts])


def test_computes_statistics_for_short_text():
    actual = dict(
        zip(
            quality.STATISTICS,
            quality.text_statistics(b"Ab ab ab.\n12 #\n12 #\n"),
            strict=True,
        )
    )
    expected = {
        "upper_case": 1 / 20,
        "digits": 4 / 20,
        "symbols": 2 / 20,
        "stutter": 0,
        "repeated_lines": 4 / 20,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert actual["distinct_words"] == pytest.approx(5 / 7)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9, 1.0])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(share):
    quality_labels = np.arange(800) % 10 < 10 * share
    model = quality.fit_model(
        compute_statistics_matrix(generate_web_texts(1, [True] * 300)),
        compute_statistics_matrix(generate_web_texts(2, quality_labels)),
    )
    assert model.prior == pytest.approx(share, abs=0.06)
    assert (
        np.mean(
            (
                model.scores(
                    compute_statistics_matrix(generate_web_texts(3, quality_labels))
                )
                >= 0.5
            )
            == quality_labels
        )
        > 0.97
    )


def test_model_trained_on_capped_sample_generalizes_to_unseen_documents(spark):
    docs = documents(
        spark, generate_web_texts(4, [doc_id % 4 != 0 for doc_id in range(1200)])
    )
    trusted_df = docs.filter("doc_id < 400 AND doc_id % 4 != 0").select("doc_id")
    model = quality.train_quality_model(
        docs.filter("doc_id < 800"), trusted_df, max_examples=500
    )
    scored_df = quality.score_quality(docs.filter("doc_id >= 800"), model)
    assert scored_df.filter("(score >= 0.5) = (doc_id % 4 != 0)").count() > 0.97 * 400


def test_prior_uses_all_documents_regardless_of_sample_size(spark):
    clean_text, corrupted_text = generate_web_texts(5, [True, False])
    # Both folds need low-quality documents, since each is scored by a model trained on the other.
    docs = documents(spark, [clean_text] * 987 + [corrupted_text] * 13)
    model = quality.train_quality_model(
        docs, docs.filter("doc_id < 100").select("doc_id"), max_examples=50
    )
    assert model.prior == pytest.approx(0.987)
    assert (
        model.scores(compute_statistics_matrix([clean_text, corrupted_text])) >= 0.5
    ).tolist() == [True, False]


def test_distributed_training_matches_in_memory_training(tuned, monkeypatch):
    # Each step runs a Spark job, and a few steps are enough to expose any difference.
    monkeypatch.setattr(quality, "descend", partial(quality.descend, steps=5))
    spark = tuned({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    docs = documents(
        spark, generate_web_texts(6, [doc_id % 4 != 0 for doc_id in range(300)])
    ).repartition(3)
    trusted_df = docs.filter("doc_id < 150 AND doc_id % 4 != 0").select("doc_id")
    local_model = quality.train_quality_model(docs, trusted_df)
    distributed_model = quality.train_quality_model(docs, trusted_df, max_collected=0)
    assert distributed_model.prior == local_model.prior
    assert distributed_model.weights == pytest.approx(local_model.weights, abs=1e-6)


@pytest.mark.parametrize(
    "trusted",
    [[], [(None,), (1,), (4,), (5,), (5,)]],
    ids=["no examples", "odd examples"],
)
def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, trusted):
    edge_case_df = make_edge_case_documents(spark, "score", "kind", "statistics")
    model = quality.train_quality_model(
        edge_case_df, table(spark, "doc_id long", trusted)
    )
    scored_df = (
        quality.score_quality(edge_case_df, model)
        .filter("score BETWEEN 0 AND 1")
        .selectExpr("doc_id", "score = 0")
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, True) for doc_id in (1, 2, 3, None)]
        + [(doc_id, False) for doc_id in (4, 5, 5, 6)],
    )
    assert quality.score_quality(documents(spark, []), model).isEmpty()
