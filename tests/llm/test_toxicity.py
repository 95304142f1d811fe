"""The abusive sentences here are synthetic test data and do not target anyone."""

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.made_up import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.made_up import table
from wellwarden.llm import toxicity
from wellwarden.llm.toxicity_grammar import (
    CASCADE,
    MATCH_KINDS,
    Symbol,
    build_transition_table,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE such a clown",
    "I will kill you.",
    "Kill yourself!",
    "Ich werde dich töten.",
    "I said you are an idiot.",
    "You are not clever, you moron.",
    'She said "hello". You are an idiot.',
    "He said nothing\nyou idiot",
    "I have just told you, youre an idiot.",
    '"You are an idiot," I said.',
    '"You are an idiot". He said no more.',
    'You are an idiot. "Hello," she said.',
    LONG_TEXT + " We are going to hurt you.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I don't think you are a complete moron.",
    "I will never hurt you.",
    "He called you an idiot.",
    'The letter said: "Pay up. I will kill you."',
    '"You are an idiot," she said.',
    "“Pay up. I will kill you!” the old pirate shouted.",
    "„Ich werde dich töten“, sagte er.",
    "Please take out the trash.",
    "We will kill the process for you.",
    "Idiotproof clownfish for you.",
]


def test_toxicity_depends_on_clause_context_not_keywords(spark):
    scored_df = toxicity.score_toxicity(documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS))
    assert sorted(
        row.doc_id
        for row in scored_df.filter("score >= 0.5").select("doc_id").collect()
    ) == [*range(len(TOXIC_TEXTS))]


@pytest.mark.parametrize(
    ("sentence", "threatens"),
    [
        ("I will find you and hurt you.", True),
        ("We'll hunt you down and kill you.", True),
        ("I want to strangle you", True),
        ("I am going to burn your house down.", True),
        ("Just go kill yourself", True),
        ("You should kill yourself.", True),
        ("Morgen werden wir euch töten.", True),
        ("Je vais te tuer.", True),
        ("Te voy a matar.", True),
        ("You will burn more calories.", False),
        ("You should kill the process.", False),
        ("Careful, you will hurt yourself.", False),
        ("Please don't hurt yourself.", False),
        ("This will destroy your data.", False),
        ("Smoking will kill you.", False),
        ("The beam can blind you, burn you or kill you.", False),
        ("Beat your eggs well.", False),
        ("We will beat your price.", False),
        ("I don't want to hurt you.", False),
        ("I will not find you and hurt you.", False),
    ],
)
def test_threat_requires_intent_and_target(sentence, threatens):
    clauses = toxicity.ClauseMatcher({}).clauses(sentence)
    assert (sum(clause["weight"] for clause in clauses) >= 1) == threatens


def test_flags_targeted_insults_at_any_text_length_but_not_incidental_terms(spark):
    targeted_insults = ["You are an idiot.", "You clown."]
    non_toxic_sentences = [
        "You are not a total idiot.",
        "He called you an idiot.",
        "Trash, garbage and useless ugly trash.",
    ]
    texts = targeted_insults + [
        f"{LONG_TEXT}\n{sentence}"
        for sentence in targeted_insults + non_toxic_sentences
    ]
    scored_df = toxicity.score_toxicity(documents(spark, texts)).select(
        "doc_id", "score"
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert scores[:2] == scores[2:4]
    assert min(scores[:4]) >= 0.5 > max(scores[4:])


def test_training_and_scoring_count_terms_consistently():
    matcher = toxicity.ClauseMatcher({"idiot": 1.0})
    text = f"{LONG_TEXT}\nYou idiot. An idiot."
    assert (
        matcher.exposures(text, 7.0)["idiot"]
        == matcher.weigh(text)[1]
        == pytest.approx(3 + 1 / 7)
    )


def test_clauses_include_span_kind_and_weight():
    text = "Größe 😀 fine.\nWell, you total idiot! I will hurt you"
    clauses = toxicity.ClauseMatcher({"idiot": 2.0}).clauses(text)
    actual = [
        (text[clause["start"] : clause["end"]], clause["kind"], clause["weight"])
        for clause in clauses
    ]
    assert actual == [
        ("you total idiot", "insult", 2 * 1.5 * 3),
        ("I will hurt you", "threat", 10),
    ]


def test_composed_transition_table_matches_sequential_transducers():
    input_symbols = random.Random(1).choices(
        [symbol for symbol in Symbol if symbol <= Symbol.LINE], k=20_000
    )
    outputs = list(input_symbols)
    weights = [1.0] * len(input_symbols)
    for transducer in CASCADE:
        state = transducer.start
        for index, symbol in enumerate(outputs):
            state, outputs[index], weight = transducer.step(state, symbol)
            weights[index] *= weight

    transition_table = build_transition_table()
    state = 0
    for symbol, output, expected_weight in zip(input_symbols, outputs, weights):
        state, kind, weight = transition_table[state][symbol]
        assert (kind, weight) == (
            MATCH_KINDS.get(output),
            pytest.approx(expected_weight),
        )
    assert {transitions[Symbol.LINE][0] for transitions in transition_table} == {0}


def test_insults_learned_in_unknown_language_generalize_to_unseen_documents(spark):
    rng = random.Random(2)

    def generate_document(doc_id):
        insults = (
            [f"grob{rng.choice('aeiou')}{rng.choice('klmnrst')}" for _ in range(3)]
            if doc_id % 4 == 0
            else []
        )
        return " ".join([generate_text(rng, 40), *insults, generate_text(rng, 20)])

    # Include a group of toxic duplicates whose benign words must not be learned as insults.
    texts = (
        [generate_document(doc_id) for doc_id in range(600)]
        + ["Grobak grobil grobut bystander"] * 50
        + ["A bystander"]
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id in range(600, 650)
    ]
    docs = documents(spark, texts)
    insults = toxicity.learn_insults(
        docs, table(spark, "doc_id long, toxic int", labels + [(None, 1), (401, None)])
    )
    flagged_df = (
        toxicity.score_toxicity(docs, insults)
        .filter("score >= 0.5 AND doc_id >= 400")
        .select("doc_id")
    )
    assert_rows_equal(
        flagged_df, [(doc_id,) for doc_id in [*range(400, 600, 4), *range(600, 650)]]
    )


def make_corpus_with_duplicates(spark, num_copies, near_duplicates=False):
    """Return documents and labels for 400 texts (every tenth toxic) followed by duplicates of one long toxic text."""
    rng = random.Random(3)
    texts = [
        generate_text(rng, 200) + " Grobak grobil grobut." * (doc_id % 10 == 0)
        for doc_id in range(400)
    ]
    long_text = generate_text(rng, 2000) + " You are an idiot." * 10
    texts += [
        f"{long_text} {generate_text(rng, 3)}" if near_duplicates else long_text
        for _ in range(num_copies)
    ]
    labels = [
        (doc_id, int(doc_id % 10 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ]
    return documents(spark, texts), table(spark, "doc_id long, toxic int", labels)


@pytest.mark.parametrize("edited", [False, True], ids=["copies", "near copies"])
def test_heavily_duplicated_toxic_text_causes_no_false_positives(spark, edited):
    docs, labels_df = make_corpus_with_duplicates(spark, 200, edited)
    flagged_df = toxicity.score_toxicity(
        docs, toxicity.learn_insults(docs, labels_df)
    ).filter("score >= 0.5")
    assert_rows_equal(
        flagged_df.select("doc_id"),
        [(doc_id,) for doc_id in [*range(0, 400, 10), *range(400, 600)]],
    )


def test_training_deduplicates_texts_regardless_of_doc_id(spark):
    docs, labels_df = make_corpus_with_duplicates(spark, 200)
    assert toxicity.learn_insults(
        docs.union(docs), labels_df
    ) == toxicity.learn_insults(*make_corpus_with_duplicates(spark, 1))


def test_learns_all_insults_in_training_example(spark):
    rng = random.Random(4)
    insults = [f"q{vowel}{consonant}" for vowel in "aeiou" for consonant in "bdfgklmn"]
    texts = [
        generate_text(rng, 8000) + " " + " ".join(insults) * (doc_id < 10)
        for doc_id in range(40)
    ]
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id < 10)) for doc_id in range(40)],
    )
    assert set(insults) <= set(
        toxicity.learn_insults(documents(spark, texts), labels_df)
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1), (5, 0), (1, 1)], [(2, 0), (6, 0)]],
    ids=["none", "toxic", "clean"],
)
def test_falls_back_to_built_in_insults_when_either_class_is_missing(spark, labels):
    labels_df = table(spark, "doc_id long, toxic int", labels)
    assert (
        toxicity.learn_insults(make_edge_case_documents(spark, "toxic"), labels_df)
        == toxicity.BUILT_IN_INSULTS
    )


def test_edge_case_rows_score_zero_and_keep_their_columns(spark):
    scored_df = toxicity.score_toxicity(
        make_edge_case_documents(spark, "SCORE", "clauses")
    )
    assert_rows_equal(
        scored_df.select("score", "clauses", "`a.b`"), [(0.0, (), "extra")] * 8
    )
    assert toxicity.score_toxicity(documents(spark, [])).isEmpty()
