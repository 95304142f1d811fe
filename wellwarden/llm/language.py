"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a fixed random
sign vector. A trigram vector is the element-wise product of its letter vectors, each rotated by position. A text
vector sums its trigrams, and a language prototype sums its texts. The prediction is the nearest prototype by cosine.

All sums are integer-valued, so prototypes do not depend on how the rows are partitioned.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log2, median, posexplode

from wellwarden.llm.tasks import (
    decode_utf8,
    iter_chunk_slices,
    share,
    encode_utf8,
    with_computed_columns,
)
from wellwarden.schemas import LONG, DOUBLE, STRING, build_schema

UNDETERMINED = "und"
PREDICTION_SCHEMA = build_schema(lang_pred=STRING, score=DOUBLE)

_TRIGRAMS_PER_BATCH = 512
# Score tolerance in standard errors. Random letter vectors give the cosine a standard error of 1 / sqrt(dimensions).
_ERROR_TOLERANCE = 3


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes, with ``languages`` in alphabetical order and one row of ``vectors`` per language."""

    languages: list[str]
    vectors: np.ndarray

    def nearest(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and cosine similarity, clipped to [0, 1]."""
        return self.measure(texts)[:2]

    def measure(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``nearest`` results plus each text's size in distinct trigrams, which ignores repetition."""
        alphabet, trigrams, text_ids, counts = _count_trigrams(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), sizes
        profiles = _sum_vectors_from_counts(
            (alphabet, trigrams, text_ids, counts),
            np.arange(len(texts)),
            self.vectors.shape[1],
        )
        cosines = _l2_normalize(profiles) @ _l2_normalize(self.vectors).T
        languages = np.where(
            profiles.any(axis=1),
            np.array(self.languages)[cosines.argmax(axis=1)],
            UNDETERMINED,
        )
        return languages, cosines.max(axis=1).round(12).clip(0, 1), sizes


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return a deterministic pseudorandom sign vector seeded by the letter."""
    bits = np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(-(-dimensions // 8)), np.uint8
    )
    return 1 - 2 * np.unpackbits(bits, count=dimensions).view(np.int8)


def sum_trigram_vectors(
    texts: Sequence[str], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the texts' trigram vectors by group ID.

    A trigram that occurs n times in a text has weight ``1 + floor(log2 n)``, so one repeated word does not dominate.
    """
    return _sum_vectors_from_counts(_count_trigrams(texts), group_ids, dimensions)


def _sum_vectors_from_counts(
    trigram_counts: tuple, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    alphabet, trigrams, text_ids, counts = trigram_counts
    letter_vectors = np.stack(
        [letter_vector(letter, dimensions) for letter in alphabet]
    )
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
    is_new = np.diff(trigrams, prepend=-1) != 0
    columns = np.cumsum(is_new) - 1
    distinct = trigrams[is_new]
    rows = group_ids[text_ids]
    weights = np.frexp(counts)[1]
    n_groups = group_ids.max() + 1

    sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(distinct), _TRIGRAMS_PER_BATCH):
        first, middle, last = np.unravel_index(
            distinct[start : start + _TRIGRAMS_PER_BATCH], (len(alphabet),) * 3
        )
        vectors = rotated[0][first] * rotated[1][middle] * rotated[2][last]
        batch = slice(*np.searchsorted(columns, [start, start + len(vectors)]))
        group_weights = np.bincount(
            rows[batch] * len(vectors) + columns[batch] - start,
            weights[batch],
            n_groups * len(vectors),
        )
        sums += group_weights.reshape(n_groups, -1).astype(np.float32) @ vectors.astype(
            np.float32
        )
    return sums


def learn_prototypes(
    docs_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = 2048,
    max_languages: int = 1000,
) -> Prototypes:
    """Fit one prototype per language from all rows that have a language label and at least one letter.

    Each task emits one vector per language. To bound the model size, exceeding ``max_languages`` raises ``ValueError``.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                labels = batch["lang"][chunk].dictionary_encode()
                vectors = sum_trigram_vectors(
                    decode_utf8(batch["text"][chunk]),
                    labels.indices.to_numpy(),
                    dimensions,
                )
                for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                    if vector.any():
                        sums[language] += vector.astype(np.int64)
                _validate_language_count(len(sums), max_languages)
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    labeled_df = docs_df.select(
        col(lang_col).cast("string").alias("lang"), encode_utf8(text_col).alias("text")
    ).dropna(subset="lang")
    partial_df = labeled_df.mapInArrow(
        compute_partial_sums, "lang string, vector array<long>"
    )
    sums_df = (
        partial_df.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    components = sums_df.limit(max_languages * dimensions + 1).toArrow()
    _validate_language_count(components.num_rows / dimensions, max_languages)
    components = components.sort_by([("lang", "ascending"), ("pos", "ascending")])
    return Prototypes(
        components["lang"].unique().to_pylist(),
        components["value"].to_numpy().reshape(-1, dimensions),
    )


def identify_language(
    docs_df: DataFrame, prototypes: Prototypes, text_col: str = "text"
) -> DataFrame:
    """Add each full text's nearest language as ``lang_pred`` and its cosine similarity as ``score``, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Duplicate rows are preserved, and empty input produces an empty result.
    """
    model_bc = share(docs_df.sparkSession, prototypes)
    return with_computed_columns(
        docs_df,
        encode_utf8(text_col),
        lambda texts: model_bc.value.nearest(decode_utf8(texts)),
        PREDICTION_SCHEMA,
    )


def learn_typical_scores(
    docs_df: DataFrame,
    prototypes: Prototypes,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, np.ndarray]:
    """Fit a curve of (text size, median cosine similarity) points for each language, ascending from size 0.

    Uses all labeled rows with at least one letter, grouped by predicted language and power-of-two size bucket.
    """
    model_bc = share(docs_df.sparkSession, prototypes)
    labeled_df = docs_df.filter(col(lang_col).isNotNull()).select(
        encode_utf8(text_col).alias("text")
    )
    schema = build_schema(PREDICTION_SCHEMA, size=LONG)
    scored_df = with_computed_columns(
        labeled_df,
        col("text"),
        lambda texts: model_bc.value.measure(decode_utf8(texts)),
        schema,
    )
    groups = scored_df.filter(col("size") > 0).groupBy("lang_pred", floor(log2("size")))
    # Rounding limits the median's aggregation buffer to 101 distinct scores per group.
    medians_df = groups.agg(avg("size"), median(F.round("score", 2)))
    curves = defaultdict(lambda: [(0.0, 0.0)])
    for language, _, size, score in sorted(medians_df.collect()):
        curves[language].append((size, score))
    return {language: np.array(points) for language, points in curves.items()}


def identify_with_thresholds(
    docs_df: DataFrame,
    prototypes: Prototypes,
    score_curves: Mapping[str, np.ndarray],
    text_col: str = "text",
) -> DataFrame:
    """Add the ``identify_language`` columns plus ``min_score``, a threshold for the text's size and predicted language.

    The threshold is halfway between 0 (unrelated text) and the expected score from ``score_curves``, minus a margin
    for noise from the random vectors.
    """
    model_bc = share(docs_df.sparkSession, prototypes)
    noise_margin = _ERROR_TOLERANCE / np.sqrt(prototypes.vectors.shape[1])

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        languages, scores, sizes = model_bc.value.measure(decode_utf8(texts))
        expected_scores = np.zeros(len(texts))
        for language in score_curves.keys() & set(languages):
            mask, (known_sizes, medians) = (
                languages == language,
                score_curves[language].T,
            )
            expected_scores[mask] = np.interp(
                np.sqrt(sizes[mask]), np.sqrt(known_sizes), medians
            )
        return languages, scores, (expected_scores / 2 - noise_margin).clip(min=0)

    return with_computed_columns(
        docs_df,
        encode_utf8(text_col),
        predict,
        build_schema(PREDICTION_SCHEMA, min_score=DOUBLE),
    )


def _validate_language_count(n_languages: float, limit: int) -> None:
    if n_languages > limit:
        raise ValueError(
            f"more than {limit} languages: check the language column, or raise max_languages"
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def _count_trigrams(
    texts: Sequence[str],
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Count letter-centered trigrams. Return the alphabet and parallel trigram, text ID and count arrays, sorted."""
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    alphabet, symbol_ids = np.unique(
        [_symbol(chr(code)) for code in distinct_codes], return_inverse=True
    )
    n_symbols = len(alphabet)
    lookup = np.zeros(
        distinct_codes[-1] + 1,
        np.int32 if n_symbols**3 * len(texts) < 2**31 else np.int64,
    )
    lookup[distinct_codes] = symbol_ids
    symbols = lookup.take(code_points)

    text_ids = np.repeat(
        np.arange(len(texts), dtype=lookup.dtype), [len(text) + 1 for text in texts]
    )[:-1]
    packed_keys = (
        (symbols[:-2] * n_symbols + symbols[1:-1]) * n_symbols + symbols[2:]
    ) * len(texts) + text_ids
    packed_keys, counts = np.unique(
        packed_keys[np.char.isalpha(alphabet).take(symbols[1:-1])], return_counts=True
    )
    return alphabet.tolist(), *np.divmod(packed_keys, len(texts)), counts


def _symbol(character: str) -> str:
    """Lowercase letters, preserve combining marks, and map any other character to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
