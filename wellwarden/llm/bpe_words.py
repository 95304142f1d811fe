"""Pre-tokenization for byte-pair encoding (BPE), configured from a ``tokenizers`` JSON file."""

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Word patterns for the two supported tokenizer families: one drops whitespace, the other keeps a leading space.
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def read_tokenizer_config(tokenizer_file: str) -> dict:
    """Load a tokenizer config. Raise ``ValueError`` for options that would make results differ from ``tokenizers``."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and _word_pattern(config) is not None
        and all(step in _NORMALIZERS for step in _flatten_steps(config["normalizer"]))
        and all(
            step["type"] == "ByteLevel" for step in _flatten_steps(config["decoder"])
        )
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and not (
            config["normalizer"] and any(token["normalized"] for token in added_tokens)
        )
    )
    if not is_supported:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return config


class WordSplitter:
    """Split texts into runs, then words, so the expensive word split happens once per distinct run in a chunk."""

    def __init__(self, config: dict) -> None:
        added_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = regex.compile(
            b"|".join(map(regex.escape, added_tokens)) or b"(?!)"
        )
        self._normalizers = [
            _normalizer(step["type"]) for step in _flatten_steps(config["normalizer"])
        ]
        # Runs are NUL-terminated and batched into one regex call, so a word must never include NUL.
        word_pattern = (
            _word_pattern(config).replace(r"\S", r"[^\s]").replace(r"[^\s", r"[^\x00\s")
        )
        self._word_or_end = regex.compile(rf"\x00|{word_pattern}")
        empty_vocab_config = config | {
            "model": config["model"] | {"vocab": {}, "merges": []}
        }
        self._library = Tokenizer.from_str(json.dumps(empty_vocab_config))

    def runs(self, texts: list[bytes]) -> pa.ListArray:
        """Split each text at boundaries that no word or normalization can span. Each added token is its own run."""
        data = b"".join(texts)
        octets = np.frombuffer(data, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = (
            np.flatnonzero(
                ((octets[1:] == ord(" ")) | (octets[1:] == ord("\n")))
                & (octets[:-1] > ord(" "))
            )
            + 1
        )
        is_boundary[
            spaces[
                (octets[spaces - 1] < 0x80)
                | ~np.isin(octets[spaces - 2], _MULTIBYTE_SPACE_BYTES)
            ]
        ] = True
        for text, offset in zip(texts, text_offsets.tolist()):
            for token in self._added.finditer(text):
                is_boundary[offset + token.start() : offset + token.end()] = False
                is_boundary[[offset + token.start(), offset + token.end()]] = True
        is_boundary[text_offsets] = True

        run_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        runs = pa.StringArray.from_buffers(
            len(run_offsets) - 1, pa.py_buffer(run_offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            pa.array(run_offsets.searchsorted(text_offsets), pa.int32()), runs
        )

    def words(self, runs: list[str]) -> pa.ListArray:
        """Return the normalized words of each run as bytes.

        Python and ``tokenizers`` use different Unicode versions, so runs containing a character they might handle
        differently fall back to ``tokenizers``.
        """
        unsafe_chars = set(filter(_is_normalization_unsafe, set("".join(runs))))
        joined = "\0".join(
            [*(run.replace("\0", " ") for run in runs), ""]
            if "\0" in unsafe_chars
            else [*runs, ""]
        )
        normalized = reduce(lambda text, step: step(text), self._normalizers, joined)
        matches = pa.array(self._word_or_end.findall(normalized), pa.binary())
        is_terminator = pc.equal(matches, b"\0").to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.flatnonzero(is_terminator) - np.arange(len(runs)))
        words = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), matches.filter(~is_terminator)
        )
        if not unsafe_chars:
            return words
        fallback_words = [
            None if unsafe_chars.isdisjoint(run) else self._library_words(run)
            for run in runs
        ]
        return pc.coalesce(pa.array(fallback_words, words.type), words)

    def _library_words(self, run: str) -> list[str]:
        normalized = (
            self._library.normalizer.normalize_str(run) if self._normalizers else run
        )
        return [
            normalized[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for substep in (
            step.get("normalizers")
            or step.get("pretokenizers")
            or step.get("decoders", [])
        ):
            yield from _flatten_steps(substep)
    elif step:
        yield step


def _word_pattern(config: dict) -> str | None:
    match list(_flatten_steps(config["pre_tokenizer"])):
        case [
            {"type": "ByteLevel", "add_prefix_space": False} as byte_level
        ] if byte_level.get("use_regex", True):
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            expected_split = {
                "type": "Split",
                "pattern": {"Regex": BARE_WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            }
            return BARE_WORD_PATTERN if split == expected_split else None
    return None


def _normalizer(step_type: str) -> Callable[[str], str]:
    if step_type == "Replace":
        return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    return (
        str.lower
        if step_type == "Lowercase"
        else partial(unicodedata.normalize, step_type)
    )


def _is_normalization_unsafe(character: str) -> bool:
    """Check for characters new or changed since Unicode 3.2, the NUL separator, or sigma (lowercased by context)."""
    category = unicodedata.ucd_3_2_0.category(character)
    return (
        category == "Cn"
        or category != unicodedata.category(character)
        or character in "\0Σ"
    )
