"""Byte-pair encoding (BPE) and decoding of full texts with a tokenization automaton.

The merges of a published tokenizer file are compiled once and broadcast; their size depends only on the file. Encoding
splits texts into words and tokenizes each distinct word with the automaton's transition tables. Decoding maps token
IDs back to their transition labels. Neither requires a shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from wellwarden.llm.bpe_automaton import compile_merges
from wellwarden.llm.bpe_words import WordSplitter, read_tokenizer_config
from wellwarden.llm.tasks import (
    decode_utf8,
    iter_chunk_slices,
    share,
    encode_utf8,
    with_computed_columns,
)
from wellwarden.schemas import STRING, build_schema

ENCODED_SCHEMA = build_schema(token_ids=ArrayType(IntegerType()))
DECODED_SCHEMA = build_schema(decoded_text=STRING)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from U+0100 onward.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

# Larger batches deduplicate more words, but a worker needs about 20 times the batch size in memory.
_BYTES_PER_BATCH = 4 * 2**20


class Encoder:
    """Encoder compiled from a byte-level BPE ``tokenizers`` file, with or without an end-of-word suffix."""

    def __init__(self, tokenizer_file: str) -> None:
        config = read_tokenizer_config(tokenizer_file)
        model = config["model"]
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._automaton = compile_merges(merges, max(vocab.values()) + 1)
        self._splitter = WordSplitter(config)

        suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.array([vocab[char] for char in _bytes_to_unicode()], np.int32)
        self._final = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()], np.int32
        )
        self._added = pa.array(
            [token["content"] for token in config["added_tokens"]], pa.string()
        )
        self._added_ids = pa.array(
            [[token["id"]] for token in config["added_tokens"]], pa.list_(pa.int32())
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token IDs for each text."""
        return _encode_with_dedup(
            self._splitter.runs([text.encode() for text in texts]), self._encode_runs
        )

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        words = self._splitter.words(runs.to_numpy(zero_copy_only=False).tolist())
        added_token_ids = self._added_ids.take(pc.index_in(runs, self._added))
        return pc.coalesce(
            added_token_ids, _encode_with_dedup(words, self._encode_words)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_bytes = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        symbols = self._inner[word_bytes]
        symbols[word_ends - 1] = self._final[word_bytes[word_ends - 1]]
        return self._automaton.paths(symbols, np.append(0, word_ends))


class Decoder:
    """Maps token IDs to bytes if the tokenizer file configures a byte-level decoder, else to raw token strings."""

    def __init__(self, tokenizer_file: str) -> None:
        config = read_tokenizer_config(tokenizer_file)
        self._spells_bytes = config["decoder"] is not None
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        vocab = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        labels = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self._spells_bytes and char_to_byte.keys() >= set(token)
            labels[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._labels = pa.array(labels, pa.binary())
        self._known = np.array([label is not None for label in labels])

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        unknown_indices = np.flatnonzero(
            (ids < 0) | (ids >= len(self._known)) | ~self._known.take(ids, mode="clip")
        )
        offsets = pa.array(
            offsets - np.searchsorted(unknown_indices, offsets), pa.int32()
        )
        labels = pa.ListArray.from_arrays(
            offsets, self._labels.take(np.delete(ids, unknown_indices))
        )
        return decode_utf8(pc.binary_join(labels, b"" if self._spells_bytes else b" "))


def encode(df: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column that matches the ``tokenizers`` library's output without adding special tokens.

    Special tokens that appear in the text are mapped to their IDs. There is no truncation or padding, and null or empty
    text yields no IDs. Duplicate rows are preserved, and empty input gives an empty result. The tokenizer file is read
    on the driver.
    """
    encoder = share(df.sparkSession, Encoder(tokenizer_file))

    def encode_batch(texts: pa.Array) -> list[pa.ListArray]:
        return [encoder.value.encode(decode_utf8(texts))]

    return with_computed_columns(
        df, encode_utf8(text_col), encode_batch, ENCODED_SCHEMA, _BYTES_PER_BATCH
    )


def decode(
    df: DataFrame, tokenizer_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded_text`` column by decoding each list of token IDs, including special tokens.

    If the tokenizer file has no decoder, tokens are joined with spaces. Null and unknown IDs are skipped, and a null or
    empty list decodes to an empty string.
    """
    decoder = share(df.sparkSession, Decoder(tokenizer_file))
    return with_computed_columns(
        df,
        F.col(token_ids_col),
        lambda ids: [decoder.value.decode(ids)],
        DECODED_SCHEMA,
    )


def round_trip(df: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Encode and decode each text, replacing the text column with ``token_ids`` and ``decoded_text``.

    Both outputs are several times larger than the input. They are computed in one Python worker and yielded in chunks,
    which uses far less memory than chaining ``encode`` and ``decode``. Null, empty and duplicate rows are handled as in
    those functions.
    """
    codec = share(df.sparkSession, (Encoder(tokenizer_file), Decoder(tokenizer_file)))
    other_schema = df.drop(
        text_col, *ENCODED_SCHEMA.names, *DECODED_SCHEMA.names
    ).schema
    output_schema = build_schema(other_schema, ENCODED_SCHEMA, DECODED_SCHEMA)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, decoder = codec.value
        for batch in batches:
            for input_chunk in iter_chunk_slices(batch[0], _BYTES_PER_BATCH):
                texts, *passthrough = batch[input_chunk].columns
                ids = encoder.encode(decode_utf8(texts))
                for chunk in iter_chunk_slices(ids):
                    decoded = pa.array(decoder.decode(ids[chunk]), pa.string())
                    yield pa.record_batch(
                        [*(col[chunk] for col in (*passthrough, ids)), decoded],
                        output_schema.names,
                    )

    other_cols = (
        F.col(f"`{name.replace('`', '``')}`").alias(f"other_{i}")
        for i, name in enumerate(other_schema.names)
    )
    return df.select(encode_utf8(text_col).alias("text"), *other_cols).mapInArrow(
        round_trip_batches, output_schema
    )


def _bytes_to_unicode() -> list[str]:
    extra_code_points = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def _encode_with_dedup(
    item_lists: pa.ListArray, encode_items: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token IDs of each list's items, encoding each distinct item only once."""
    items = item_lists.flatten().dictionary_encode()
    ids = encode_items(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(item_lists.offsets), ids.flatten())
