"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar determines whether a match is targeted, negated or reported speech. A lexicon maps insult terms to
weights; the built-in one can be extended from labelled documents in any language. Scoring takes a single pass
over the texts with no shuffle.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from wellwarden.llm.descent import descend
from wellwarden.llm.sampling import bounded_sample, sample_documents
from wellwarden.llm.tasks import (
    decode_utf8,
    iter_chunk_slices,
    share,
    encode_utf8,
    with_computed_columns,
)
from wellwarden.llm.toxicity_grammar import (
    CLAUSE_ENDS,
    TARGETED,
    WORD_CLASSES,
    Symbol,
    build_transition_table,
    mark_citations,
)
from wellwarden.schemas import LONG, DOUBLE, STRING, build_schema
from wellwarden.sources.scratch import materialize

# English insults and their weights. The second group has a lower weight because its words also have harmless uses.
BUILT_IN_INSULTS = {
    **dict.fromkeys(
        "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scum scumbag".split(),
        0.8,
    ),
    **dict.fromkeys(
        "clown disgusting dumb fool garbage pathetic stupid trash ugly useless worthless".split(),
        0.4,
    ),
}

CLAUSE_SCHEMA = build_schema(start=LONG, end=LONG, kind=STRING, weight=DOUBLE)
SCORES_SCHEMA = build_schema(score=DOUBLE, clauses=ArrayType(CLAUSE_SCHEMA))
_TERM_FACTORS_SCHEMA = build_schema(
    terms=ArrayType(IntegerType()), factors=ArrayType(DOUBLE)
)

# The toxicity threshold is a total weight of 1. Untargeted, negated and reported matches are divided by a norm that
# grows with the square root of text length, so a few of them do not flag a long document. Targeted insults and
# threats keep their full weight.
_TYPICAL_LENGTH = 2000
_MAX_LENGTH_NORM = 7.0
_STEEPNESS = 6

_TOKEN = re.compile(r"""\w+(?:['’]\w+)?|[\n!",.:;?«»“”„]""")
_STEM_LENGTHS = range(4, 9)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORD_COUNT_CHUNK_BYTES = 8 * 2**20

# Expected fraction of documents containing an insult that are toxic, and expected fraction of incorrect labels.
_INSULT_PRECISION = 0.9
_LABEL_NOISE = 0.01
# Minimum log-likelihood ratio for a candidate term. Terms with a lower ratio are regularized more strongly.
_MIN_EVIDENCE = 6.0
_WEIGHT_PENALTY = 30.0
_MAX_TERM_WEIGHT = 4.0

# Start offset, end offset, and the (token, kind, factor) of each match in the span.
Clause = tuple[int, int, list[tuple[str, str, float]]]


class ClauseMatcher:
    """Match clauses using the grammar and an insult lexicon.

    A term ending in ``*`` is a stem. A word's weight is the sum of the weights of all terms it matches.
    """

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._insults = {
            _normalize_text(term): weight for term, weight in insults.items()
        }
        self._stem_lengths = sorted(
            {len(term) - 1 for term in self._insults if term.endswith("*")}
        )
        self._classes = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self._classes["\n"] = Symbol.LINE
        self._machine = build_transition_table()
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in [*self._insults, *WORD_CLASSES[Symbol.HARM].split()]:
            self._triggers.add_word(term.removesuffix("*"))
        self._triggers.make_automaton()

    def clauses(self, text: str) -> list[dict]:
        """Return each matched clause's span in code points, the kind of its highest-weighted match, and its weight."""
        return self.weigh(text)[0]

    def weigh(self, text: str) -> tuple[list[dict], float]:
        """Return the matched clauses and their length-normalized total weight."""
        clauses = []
        total = 0.0
        length_norm = _length_norm(text)
        for start, end, matches in self._matches(text):
            weighted = [
                (factor * self._weight(token, kind), kind)
                for token, kind, factor in matches
            ]
            clauses.append(
                {
                    "start": start,
                    "end": end,
                    "kind": max(weighted)[1],
                    "weight": sum(w for w, _ in weighted),
                }
            )
            total += sum(
                _normalize_factor(factor, length_norm) * self._weight(token, kind)
                for token, kind, factor in matches
            )
        return clauses, total

    def exposures(self, text: str, length_norm: float) -> dict[str, float]:
        """Return the sum of length-normalized match factors for each lexicon term in the text, sorted by term."""
        factors = Counter()
        for token, kind, factor in chain.from_iterable(
            matches for _, _, matches in self._matches(text)
        ):
            factors.update(
                dict.fromkeys(
                    self._terms(token) if kind == "insult" else (),
                    _normalize_factor(factor, length_norm),
                )
            )
        return dict(sorted(factors.items()))

    def _matches(self, text: str) -> Iterator[Clause]:
        """Yield matched clauses. Lines without a trigger are skipped: they cannot match, and state resets per line."""
        offset = 0
        for line in text.split("\n") if self._is_triggered(text) else ():
            if self._is_triggered(line):
                yield from self._run_machine(line + "\n", offset)
            offset += len(line) + 1

    def _is_triggered(self, text: str) -> bool:
        """Return whether any word starts with an insult term or a violent verb."""
        normalized = " " + _normalize_text(text)
        return any(
            not normalized[end - length].isalpha()
            for end, length in self._triggers.iter(normalized)
        )

    def _run_machine(self, line: str, offset: int) -> Iterator[Clause]:
        state, start, matches = 0, None, []
        symbols = mark_citations(
            [self._symbol(token[0]) for token in _TOKEN.finditer(line)]
        )
        for token, symbol in zip(_TOKEN.finditer(line), symbols):
            state, kind, factor = self._machine[state][symbol]
            if start is None:
                start = token.start()
            if kind:
                matches.append((token[0], kind, factor))
            elif symbol in CLAUSE_ENDS:
                if matches:
                    yield offset + start, offset + token.start(), matches
                start, matches = None, []

    def _symbol(self, token: str) -> Symbol:
        return self._classes.get(_normalize_text(token)) or (
            Symbol.INSULT if self._terms(token) else Symbol.WORD
        )

    def _terms(self, token: str) -> list[str]:
        word = _normalize_text(token)
        stems = (
            f"{word[:length]}*" for length in self._stem_lengths if length <= len(word)
        )
        return [term for term in (word, *stems) if term in self._insults]

    def _weight(self, token: str, kind: str) -> float:
        return (
            sum(self._insults[term] for term in self._terms(token))
            if kind == "insult"
            else 1.0
        )


def score_toxicity(
    docs: DataFrame, insults: Mapping[str, float] = BUILT_IN_INSULTS, text: str = "text"
) -> DataFrame:
    """Add ``clauses``, listing every matched clause in the full text, and a toxicity ``score`` from 0 to 1.

    The score reaches 0.5 at a total clause weight of 1. Targeted insults and threats keep their full weight at any
    length; untargeted, negated and reported matches are down-weighted in longer texts. Null or empty text has no
    clauses and scores 0. Duplicate rows are preserved, and empty input returns an empty result.
    """
    matcher = share(docs.sparkSession, ClauseMatcher(insults))

    def score_chunk(chunk: pa.Array) -> tuple[np.ndarray, list]:
        clauses, totals = zip(*map(matcher.value.weigh, decode_utf8(chunk)))
        return _score(np.array(totals)), list(clauses)

    return with_computed_columns(docs, encode_utf8(text), score_chunk, SCORES_SCHEMA)


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 100_000,
    max_terms: int = 20_000,
) -> dict[str, float]:
    """Return the built-in lexicon extended with words and stems that predict a label of 1.

    At most ``max_examples`` labelled texts are sampled by hash and deduplicated by text and label. Up to
    ``max_terms`` terms that are rare in non-toxic examples become candidates. Their weights are fitted jointly on
    all examples by maximum likelihood under the grammar, so a word that merely co-occurs with real insults gets no
    weight. Null keys and labels are ignored, and a key with conflicting labels is treated as toxic. No terms are
    learned unless both classes are present.
    """
    labels_by_key = (
        labels.dropna(subset=label)
        .groupBy(col(key).alias("key"))
        .agg(F.max(col(label) == 1).alias("toxic"))
    )
    texts = docs.select(col(key).alias("key"), encode_utf8(text).alias("text"))
    examples = _distinct_examples(texts, labels_by_key, max_examples)
    candidates = _candidate_terms(examples, max_terms)
    if not candidates:
        return dict(BUILT_IN_INSULTS)

    matcher = share(docs.sparkSession, ClauseMatcher(candidates))
    term_ids = share(
        docs.sparkSession, {term: term_id for term_id, term in enumerate(candidates)}
    )

    def extract_term_factors(chunk: pa.Array) -> tuple[list, list]:
        doc_factors = [
            matcher.value.exposures(doc, round(_length_norm(doc), 1))
            for doc in decode_utf8(chunk)
        ]
        return [
            [term_ids.value[term] for term in factors] for factors in doc_factors
        ], [list(factors.values()) for factors in doc_factors]

    features = with_computed_columns(
        examples, col("text"), extract_term_factors, _TERM_FACTORS_SCHEMA
    )
    # Near-duplicate documents produce the same features, so deduplicate to count them once.
    distinct_features = (
        features.filter(size("terms") > 0)
        .select("toxic", "terms", "factors")
        .distinct()
    )
    training_table = (
        distinct_features.withColumn("order", xxhash64("toxic", "terms", "factors"))
        .toArrow()
        .sort_by("order")
    )
    learned_weights = _fit_weights(training_table, candidates)
    return BUILT_IN_INSULTS | {
        term: max(weight, BUILT_IN_INSULTS.get(term, 0))
        for term, weight in learned_weights.items()
    }


def _distinct_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct (text, label) pairs, shuffling only their digests."""
    sampled = sample_documents(texts, labels, "key", limit, "toxicity")
    digest = concat(sha2("text", 256), col("toxic").cast("string")).alias("digest")
    materialized = materialize(
        sampled.select(
            "text", "toxic", digest, monotonically_increasing_id().alias("row")
        )
    )
    first_rows = bounded_sample(
        materialized.groupBy("digest").agg(F.min("row").alias("row")),
        "digest",
        limit,
        "toxicity",
    )
    return materialized.join(broadcast(first_rows.select("row")), "row").select(
        "text", "toxic"
    )


def _length_norm(text: str) -> float:
    return min(math.sqrt(1 + len(text) / _TYPICAL_LENGTH), _MAX_LENGTH_NORM)


def _normalize_factor(factor: float, length_norm: float) -> float:
    """Length-normalize factors below ``TARGETED``, which only targeted, non-negated, non-reported matches reach."""
    return factor if factor >= TARGETED else factor / length_norm


def _score(totals: np.ndarray) -> np.ndarray:
    return 1 - 1 / (1 + totals**_STEEPNESS)


def _normalize_text(text: str) -> str:
    return text.casefold().replace("’", "'")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic and non-toxic documents, per chunk."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _WORD_COUNT_CHUNK_BYTES):
            normalized = [
                _normalize_text(text).encode().translate(_PUNCTUATION_TO_SPACE)
                for text in decode_utf8(batch["text"][chunk_slice])
            ]
            token_lists = pc.ascii_split_whitespace(
                pa.array(normalized).cast(pa.string())
            )
            words = token_lists.flatten().dictionary_encode()
            vocab_size = len(words.dictionary)
            doc_word_keys = np.sort(
                token_lists.value_parent_indices().to_numpy() * vocab_size
                + words.indices.to_numpy()
            )
            doc_indices, word_ids = np.divmod(
                doc_word_keys[np.diff(doc_word_keys, prepend=-1) != 0], vocab_size
            )
            is_toxic = batch["toxic"][chunk_slice].to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            toxic_counts, clean_counts = (
                np.bincount(word_ids[mask], minlength=vocab_size)
                for mask in (is_toxic, ~is_toxic)
            )
            is_valid_word = pc.and_(
                pc.utf8_is_alpha(words.dictionary),
                pc.less(pc.utf8_length(words.dictionary), 50),
            )
            yield pa.record_batch(
                {"word": words.dictionary, "toxic": toxic_counts, "clean": clean_counts}
            ).filter(is_valid_word)


def _candidate_terms(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return the top candidate terms with their log-likelihood ratios (insult versus ordinary word)."""
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(*sums))
    toxic_total, clean_total = word_counts.agg(*sums).first()
    if not toxic_total or not clean_total:
        return {}

    base_rate = min(toxic_total / (toxic_total + clean_total), 0.5)
    toxic_llr = math.log(_INSULT_PRECISION / base_rate)
    clean_llr = math.log((1 - _INSULT_PRECISION) / (1 - base_rate))
    stems = [
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    ]
    exploded_terms = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    terms = exploded_terms.groupBy("term").agg(*sums, count("*").alias("forms"))
    # A stem that matches only one word form is redundant with that word.
    terms = terms.filter(~col("term").endswith("*") | (col("forms") > 1))
    scored_terms = terms.select(
        "term", (col("toxic") * toxic_llr + col("clean") * clean_llr).alias("evidence")
    )
    top_terms = (
        scored_terms.filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(limit)
    )
    return dict(top_terms.collect())


def _fit_weights(examples: pa.Table, evidence: Mapping[str, float]) -> dict[str, float]:
    """Fit term weights by L1-regularized maximum likelihood, using gradient descent on the log weights."""
    if not examples.num_rows:
        return {}
    row_indices = np.repeat(
        np.arange(examples.num_rows), pc.list_value_length(examples["terms"]).to_numpy()
    )
    term_ids, factors = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "factors")
    )
    is_toxic = examples["toxic"].to_numpy()
    penalties = _WEIGHT_PENALTY / np.array(list(evidence.values()))

    def gradient(log_weights: np.ndarray) -> np.ndarray:
        weights = np.exp(log_weights)
        totals = np.bincount(row_indices, weights[term_ids] * factors)
        scores = _score(totals)
        toxic_label_prob = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * scores
        row_gradients = (
            _STEEPNESS
            * scores
            * (1 - scores)
            / totals
            / np.where(is_toxic, toxic_label_prob, toxic_label_prob - 1)
        )
        return weights * (
            penalties
            - np.bincount(term_ids, factors * row_gradients[row_indices], len(evidence))
        )

    weights = (
        np.exp(descend(gradient, -np.log1p(penalties)))
        .clip(max=_MAX_TERM_WEIGHT)
        .round(3)
    )
    return {
        term: weight
        for term, weight in zip(evidence, weights.tolist())
        if weight >= 0.05
    }
