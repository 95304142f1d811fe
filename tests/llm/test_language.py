import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.made_up import table
from wellwarden.llm import language


def reference_text_vector(text, dimensions):
    padded = (
        " " + "".join(char.lower() if char.isalpha() else " " for char in text) + " "
    )
    trigrams = Counter(
        trigram for trigram in zip(padded, padded[1:], padded[2:]) if trigram[1] != " "
    )
    total = np.zeros(dimensions)
    for trigram, count in trigrams.items():
        first, middle, last = (
            language.letter_vector(char, dimensions) for char in trigram
        )
        total += count.bit_length() * np.roll(first, 2) * np.roll(middle, 1) * last
    return total


def samples(spark, seed, n_docs, n_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=n_docs)
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, generate_text(rng, n_words, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )


def test_trigram_vector_sums_match_reference():
    cjk_text = "".join(map(chr, range(0x4E00, 0x5400)))
    texts = [
        "",
        "a",
        "Größe, 12 ab\0ab ab ab",
        generate_text(random.Random(1), 900, "bb"),
        cjk_text,
        "?!",
    ]
    expected = [reference_text_vector(text, 64) for text in texts]
    assert np.array_equal(
        language.sum_trigram_vectors(texts, np.arange(len(texts)), 64), expected
    )
    assert np.array_equal(
        language.sum_trigram_vectors(texts, np.zeros(len(texts), int), 64),
        [sum(expected)],
    )


def test_identifies_unseen_short_texts_regardless_of_training_partitioning(spark):
    train_df = samples(spark, 1, 60, 50)
    prototypes = language.learn_prototypes(train_df)
    assert np.array_equal(
        prototypes.vectors, language.learn_prototypes(train_df.coalesce(1)).vectors
    )
    assert (
        language.identify_language(samples(spark, 2, 300, 4), prototypes)
        .filter("lang_pred = lang")
        .count()
        == 300
    )


def test_texts_without_letters_are_undetermined(spark):
    docs = make_edge_case_documents(spark, "score", "lang_pred", "vector")
    prototypes = language.learn_prototypes(docs)
    result_df = language.identify_language(docs, prototypes).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    expected = [(doc_id, "und", False) for doc_id in (1, 2, 3, None)] + [
        (doc_id, "aa", True) for doc_id in (4, 5, 5, 6)
    ]
    assert_rows_equal(result_df, expected)
    assert prototypes.nearest(["12 ½ 😀 _"])[0] == ["und"]


def test_language_ties_are_broken_alphabetically(spark):
    tied_docs = table(spark, DOCUMENT_SCHEMA, [(1, "kalo", "zz"), (2, "kalo", "yy")])
    result_df = language.identify_language(
        tied_docs, language.learn_prototypes(tied_docs)
    )
    assert_rows_equal(result_df.select("lang_pred", "score"), [("yy", 1.0)] * 2)


def test_language_is_undetermined_without_training_data(spark):
    prototypes = language.learn_prototypes(documents(spark, []))
    assert (
        language.identify_language(documents(spark, ["kalo"]), prototypes)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(documents(spark, []), prototypes).isEmpty()


def test_learn_prototypes_enforces_max_languages(spark):
    with pytest.raises(Exception, match="more than 2 languages"):
        language.learn_prototypes(samples(spark, 1, 30, 5), max_languages=2)
