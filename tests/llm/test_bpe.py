import json
import random
import sys
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.made_up import table
from wellwarden.llm import bpe
from wellwarden.llm.bpe_automaton import START_STATE, compile_merges

# Pre-tokenizer edge cases: unusual whitespace, combining marks, case mappings and special tokens.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\0",
    "'s",
    "'LL",
    "'",
    "12",
    "½",
    "!?",
    "ß",
    "İ",
]
FRAGMENTS += [
    "\N{LINE SEPARATOR}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{EN QUAD}",
    "\N{COMBINING ACUTE ACCENT}",
    "e",
    "é",
]
FRAGMENTS += [
    "ΟΔΟΣ",
    "ﬁ",
    "한",
    "語",
    "😀",
    "The",
    "aaaaaaa",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
]


def apply_merges_sequentially(symbols, merges):
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            if result[-1:] == [left] and symbol == right:
                result[-1] = merged
            else:
                result.append(symbol)
        symbols = result
    return list(symbols)


def generate_random_merges(rng):
    vocab, merges = [(0,), (1,)], []
    while len(merges) < 10:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (token := vocab[left] + vocab[right]) not in vocab and len(token) <= 6:
            merges.append((left, right, len(vocab)))
            vocab.append(token)
    return merges, vocab


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    merges, vocab = generate_random_merges(random.Random(seed))
    automaton = compile_merges(merges, len(vocab))
    for first, second in product(range(len(vocab)), repeat=2):
        accepted = automaton.has_arc(START_STATE, first) and automaton.has_arc(
            automaton.destinations[first], second
        )
        assert accepted == (
            apply_merges_sequentially(vocab[first] + vocab[second], merges)
            == [first, second]
        )

    words = [word for length in range(10) for word in product((0, 1), repeat=length)]
    for batch in (words, words[-3:], words[400:403]):
        paths = automaton.paths(
            np.array(sum(batch, ())), np.cumsum([0, *map(len, batch)])
        )
        assert paths.to_pylist() == [
            apply_merges_sequentially(word, merges) for word in batch
        ]


def test_compile_merges_rejects_forward_reference():
    with pytest.raises(ValueError, match="before any merge uses it"):
        compile_merges([(2, 0, 3), (0, 1, 2)], 4)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_edge_cases_and_unicode(tokenizer_dir, name):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    codepoints = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 101),
    ]
    texts += [
        " ".join(f"A{chr(cp)}" for cp in codepoints[a:b])
        for a, b in pairwise(range(0, len(codepoints), 500))
    ]
    texts += [
        generate_text(rng, 500, "bb"),
        "".join(rng.choices("abcde", k=20_000)),
        "=" * 20_000,
    ]
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    actual = bpe.Encoder(str(tokenizer_dir / name)).encode(texts).to_pylist()
    mismatches = [
        text
        for text, ids in zip(texts, actual)
        if ids != reference.encode(text, add_special_tokens=False).ids
    ]
    assert mismatches == []


def test_round_trip_matches_reference_on_edge_case_rows(spark, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    token_ids = [
        reference.encode(row[1] or "", add_special_tokens=False).ids
        for row in EDGE_CASE_ROWS
    ]
    expected = [
        (row[0], ids, reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(EDGE_CASE_ROWS, token_ids)
    ]
    docs = make_edge_case_documents(spark, "token_ids", "decoded_text").coalesce(2)
    for result_df in (
        bpe.decode(bpe.encode(docs, path), path),
        bpe.round_trip(docs, path),
    ):
        assert_rows_equal(
            result_df.filter("`a.b` = 'extra'").select(
                "doc_id", "token_ids", "decoded_text"
            ),
            expected,
        )


def test_byte_level_round_trip_preserves_text(spark, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    texts = ["".join(FRAGMENTS), " ".join(FRAGMENTS)]
    invalid_utf8_df = spark.range(1).select(lit(b"a\xffb").cast("string"))
    docs = documents(spark, texts).select("text").union(invalid_utf8_df).coalesce(1)
    decoded_df = bpe.decode(bpe.encode(docs, path), path).select("decoded_text")
    assert_rows_equal(
        decoded_df, [(text,) for text in [*texts, "a\N{REPLACEMENT CHARACTER}b"]]
    )
    assert bpe.encode(documents(spark, []), path).isEmpty()


def test_decode_skips_invalid_token_ids(spark, tokenizer_dir):
    df = table(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([-1, 64, None, 10**6, 65],), ([66],)],
    ).coalesce(1)
    decoded_df = bpe.decode(df, str(tokenizer_dir / "byte_bpe_50k.json")).select(
        "decoded_text"
    )
    assert_rows_equal(decoded_df, [("",), ("",), ("ab",), ("c",)])


def test_encoder_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    config = json.loads(
        (tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Encoder(str(tmp_path / "other.json"))
