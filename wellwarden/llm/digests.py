"""Document similarity digests based on the quartiles of hashed byte-triplet counts.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), with custom hash functions and layout.
A five-byte window slides over the text, and six triplets per window are hashed into 256 buckets. The digest encodes
the log-scaled text length, two quartile ratios of the bucket counts, and each bucket's quartile in two bits.
"""

import hashlib
import math
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, conv, substring

from wellwarden.llm.tasks import encode_utf8, with_computed_columns
from wellwarden.schemas import STRING, build_schema

BUCKETS = 256
WINDOW = 5
# Window positions of each triplet. Every triplet ends at the window's last byte, so none is counted twice.
TRIPLETS = [(*pair, WINDOW - 1) for pair in combinations(range(WINDOW - 1), 2)]

# Average distance between two unrelated digests. Distances are capped at this value.
MAX_DISTANCE = 416

_LENGTH_STEP = 1.25
_LENGTH_PENALTY = 6
_OPPOSITE_PENALTY = 3
_HEADER_DIGITS = 4
_BYTES_PER_CHUNK = 2**16


def hash_tables() -> np.ndarray:
    """Build random tables indexed by window position, byte value and triplet. A bucket is the XOR of three entries."""
    random_bytes = np.frombuffer(
        hashlib.shake_128(b"byte triplets").digest(WINDOW * 256 * 8), np.uint8
    )
    mask = np.zeros((WINDOW, 1, 8), np.uint8)
    for lane, triplet in enumerate(TRIPLETS):
        mask[list(triplet), 0, lane] = 1
    return random_bytes.reshape(WINDOW, 256, 8) * mask


# Pack the eight byte lanes into a uint64 so that one lookup per window position covers all triplets.
_PACKED_TABLES = hash_tables().view(np.uint64)[:, :, 0]


def bucket_counts(text: bytes) -> np.ndarray:
    """Count the triplets in each bucket. The text is left-padded with zero bytes so short texts still have windows."""
    padded = np.frombuffer(bytes(WINDOW - 1) + text, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _BYTES_PER_CHUNK):
        chunk = padded[start : start + _BYTES_PER_CHUNK + WINDOW - 1].astype(np.intp)
        n_windows = len(chunk) - WINDOW + 1
        packed_hashes = _PACKED_TABLES[0].take(chunk[:n_windows])
        for position in range(1, WINDOW):
            packed_hashes ^= _PACKED_TABLES[position].take(
                chunk[position : position + n_windows]
            )
        counts += np.bincount(packed_hashes.view(np.uint8), minlength=BUCKETS)
    counts[0] -= (8 - len(TRIPLETS)) * len(text)
    return counts


def digest(text: bytes) -> str:
    """Return 132 hex digits: the length code, two quartile ratios, then all buckets' high bits and their low bits."""
    counts = bucket_counts(text)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    quartile_codes = quartiles.searchsorted(counts)
    lower, median, upper = quartiles.tolist()
    length_code = round(math.log(len(text) + 1, _LENGTH_STEP))
    header = f"{length_code:02x}{15 * lower // max(upper, 1):x}{15 * median // max(upper, 1):x}"
    return (
        header + np.packbits([quartile_codes >> 1, quartile_codes & 1]).tobytes().hex()
    )


def with_digests(
    docs_df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a column with the digest of each full text, without a shuffle.

    Identical texts have identical digests, and null text gets the empty string's all-zero digest. Duplicate rows are
    preserved, and empty input produces an empty result.
    """

    def compute_digests(texts: pa.Array) -> list[list[str]]:
        return [[digest(text) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs_df,
        encode_utf8(text_col),
        compute_digests,
        build_schema(**{output_col: STRING}),
    )


def difference(first: Column, second: Column) -> Column:
    """Return the distance between two digests, from 0 to ``MAX_DISTANCE``, or null if either is null.

    Sums the per-bucket quartile differences, doubled for opposite quartiles, plus length and ratio penalties.
    """

    def header_distance(start: int, n_digits: int) -> Column:
        return F.abs(
            _parse_hex_slice(first, start, n_digits)
            - _parse_hex_slice(second, start, n_digits)
        )

    terms = [
        _LENGTH_PENALTY * header_distance(0, 2),
        header_distance(2, 1),
        header_distance(3, 1),
    ]
    for start in range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 4, 16):
        diffs = [
            a.bitwiseXOR(b)
            for a, b in zip(
                _quartile_bitmasks(first, start), _quartile_bitmasks(second, start)
            )
        ]
        terms += [
            *map(bit_count, diffs),
            _OPPOSITE_PENALTY * bit_count(diffs[0].bitwiseAND(diffs[2])),
        ]
    excess = reduce(add, terms) - MAX_DISTANCE
    return (MAX_DISTANCE + (excess - F.abs(excess)) / 2).cast("int")


def likeness(first: Column, second: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical)."""
    return 1 - difference(first, second) / MAX_DISTANCE


def _parse_hex_slice(hex_digest: Column, start: int, length: int) -> Column:
    return conv(substring(hex_digest, start + 1, length), 16, -10).cast("long")


def _quartile_bitmasks(hex_digest: Column, start: int) -> list[Column]:
    """Return bitmasks marking which of 64 buckets have counts above the first, second and third quartiles."""
    high = _parse_hex_slice(hex_digest, start, 16)
    low = _parse_hex_slice(hex_digest, start + BUCKETS // 4, 16)
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]
