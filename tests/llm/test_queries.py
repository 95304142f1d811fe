"""Test the named corpus queries on sample data: models on their held-out fold, the rest against exact results."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.brute_force import label_connected_components
from wellwarden.llm import command, queries


@pytest.fixture(scope="module")
def docs(fleet):
    labels = pd.read_parquet(f"{fleet}/labels.parquet")
    return (
        pd.read_parquet(f"{fleet}/documents.parquet")
        .merge(labels, how="left")
        .sort_values("doc_id")
    )


def held_out(result_df, docs, fold_index, num_folds):
    merged = docs.merge(result_df.toPandas(), on="doc_id", validate="one_to_one")
    assert merged.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold_index
        for doc_id in docs.doc_id
    ]
    assert merged.score.between(0, 1).all()
    return merged[merged.held_out]


def recall_by_label(predictions, label_col):
    return (
        (predictions.predicted == predictions[label_col])
        .groupby(predictions[label_col])
        .mean()
    )


def test_toxicity_recall_on_held_out_fold(spark, fleet, docs):
    recall = recall_by_label(
        held_out(queries.toxicity_scores(spark, fleet), docs, 0, 5), "toxic"
    )
    assert recall[0] >= 0.97 and recall[1] >= 0.75


def test_quality_recall_on_held_out_fold(spark, fleet, docs):
    assert (
        recall_by_label(
            held_out(queries.quality_scores(spark, fleet), docs, 1, 3), "quality"
        ).min()
        >= 0.95
    )


def test_language_id_accuracy_on_held_out_fold(spark, fleet, docs):
    predictions = held_out(queries.document_languages(spark, fleet), docs, 0, 5)
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.98


def test_token_digests_match_reference_tokenizer(spark, fleet, docs, tokenizer_dir):
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_dir / queries.DEFAULT_TOKENIZER)
    )
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, token_ids)), reference_tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert_rows_equal(queries.token_digests(spark, fleet), expected)


def test_shards_cover_all_documents_and_rebalance_only_to_new_shard(spark, fleet, docs):
    shards_df = queries.document_shards(spark, fleet).where(
        "shard BETWEEN 0 AND 15 AND grown_shard IN (shard, 16)"
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in zip(docs.doc_id, docs.text.str.encode("utf-8"))
    ]
    assert_rows_equal(shards_df.select("doc_id", "size", "text_crc32"), expected)


def test_simhash_groups_are_consistent_with_output_fingerprints(spark, fleet, docs):
    groups = docs.merge(
        queries.simhash_duplicates(spark, fleet).toPandas(), on="doc_id"
    )
    assert (
        len(groups) == len(docs)
        and groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    )
    fingerprints = np.array(
        [int(hex_value, 16) for hex_value in groups.fingerprint], np.uint64
    )
    roots = label_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    )
    assert groups.component_id.tolist() == groups.doc_id.iloc[roots].tolist()
    assert groups.component_id.nunique() <= groups.text.nunique() < len(groups)


def test_cli_writes_source_mix_close_to_corpus_size(spark, fleet, docs, tmp_path):
    command.main(
        arguments=["source_mix", "--data", fleet, "--output", str(tmp_path / "mix")]
    )
    mix = pd.read_parquet(tmp_path / "mix")
    assert mix.shuffle_key.is_monotonic_increasing and len(
        mix.merge(docs[["doc_id", "text"]])
    ) == len(mix)
    assert mix.n_chars.sum() == pytest.approx(docs.n_chars.sum(), rel=0.2)
