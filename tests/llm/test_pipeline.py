"""All documents here, including the toxic one, are synthetic test data."""

import random
import string

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table
from wellwarden.sources.scratch import materialize

RNG = random.Random(1)
CLEAN_DOCS = [
    (
        doc_id,
        generate_text(RNG, 2000 if doc_id == 100 else 60),
        "aa",
        f"source {doc_id % 2}",
    )
    for doc_id in range(100, 160)
]
INJECTED_DOCS = [
    (
        200,
        generate_text(RNG, 30) + " You are an idiot. " + generate_text(RNG, 30),
        "aa",
        "web",
    ),
    (201, "12 34 !!", "aa", "web"),
    (202, CLEAN_DOCS[0][1], "aa", "web"),
    (203, CLEAN_DOCS[0][1] + " Kalo.", "aa", "web"),
    (204, generate_text(RNG, 60), None, "web"),
]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, DOCUMENT_SCHEMA, CLEAN_DOCS + INJECTED_DOCS).coalesce(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_handles_edge_cases(
    spark, dataset, tokenizer_dir
):
    docs, stage_input_ids = (
        table(spark, DOCUMENT_SCHEMA, CLEAN_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        stage_input_ids.append(
            [doc_id for doc_id, in collect_rows(docs.select("doc_id"))]
        )
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "copy", "token_ids").coalesce(
                    2
                ),
                dataset,
            )
        )
        if name == "language_id":
            assert docs.filter("doc_id = 204").first().lang == "aa"
    removed_ids = [
        set(before) - set(after)
        for before, after in zip(stage_input_ids, stage_input_ids[1:4])
    ]
    assert removed_ids == [{200}, {1, 2, 3, None, 201}, {6, 202, 203}]
    assert len(stage_input_ids[3]) == len(set(stage_input_ids[3])) and len(
        stage_input_ids[4]
    ) > len(set(stage_input_ids[4]))
    assert docs.count() == len(stage_input_ids[4])


def test_language_filter_drops_unknown_languages_and_keeps_short_or_repetitive_texts(
    spark, fleet
):
    rng = random.Random(2)
    # Synthetic sentences and random letters.
    unknown_language_texts = [
        "Il treno per Roma parte domani mattina dalla stazione centrale e arriva nel pomeriggio.",
        "Huomenna aamulla juna lähtee Helsingistä ja saapuu iltapäivällä Ouluun.",
        "Jutro rano pociąg odjeżdża z Warszawy i przyjeżdża po południu do Krakowa.",
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(300)
        ),
    ]
    known_language_texts = [
        "The end.",
        "Und der",
        "the end " * 500,
        "The train to London leaves tomorrow morning from the central station and arrives in the afternoon.",
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, unknown_language_texts + known_language_texts), fleet
    )
    assert {row.text for row in filtered_df.collect()} == set(known_language_texts)


def test_pipeline_outputs_token_ids_for_clean_documents(spark, dataset, tokenizer_dir):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    texts = {doc_id: text for doc_id, text, *_ in CLEAN_DOCS + INJECTED_DOCS[-1:]}
    rows = corpus_pipeline.run(spark, dataset).collect()
    assert len(rows) > 30
    assert all(
        row.token_ids
        == reference_tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, dataset, tokenizer_dir, name, stage):
    assert stage(spark, documents(spark, []), dataset).collect() == []
