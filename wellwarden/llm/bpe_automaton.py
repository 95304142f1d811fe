"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). Construction starts with one
state that accepts any sequence of single symbols. Each merge (u, v), in order, then adds a transition uv wherever u
was followed by v, and a copy of the state after u with no outgoing transition on v. Every word matches exactly one
path in the resulting DFA, and that path's labels are its tokens.

Storing every transition explicitly would take billions of entries. However, all transitions with the same label reach
the same state, and with a suitable label ordering each merge blocks one contiguous interval of labels. A state's row
in the transition table is therefore stored as a short list of interval bounds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

START_STATE = 0
NONE = -1

# Below this many words, vectorized traversal is slower than processing each word individually.
_MIN_VECTORIZED_BATCH = 8

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Labels:
    """Token lookup tables: ``lengths``, each token's longest proper prefix token (``shorter``), and a trie.

    The trie edge ``node * vocab_size + symbol`` leads to the corresponding entry in ``nodes``. A node ID below
    ``vocab_size`` represents the token with that ID.
    """

    lengths: np.ndarray
    shorter: np.ndarray
    edges: pa.Array
    nodes: np.ndarray

    def longest(self, symbols: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each position without crossing a word boundary."""
        vocab_size = len(self.lengths)
        longest_match = symbols.copy()
        in_word = np.ones(len(symbols) + 1, bool)
        in_word[word_ends] = False
        starts = np.arange(len(symbols))
        nodes = symbols.astype(np.int64)
        depth = 1
        while (active := in_word[starts + depth]).any():
            starts, nodes = starts[active], nodes[active]
            edges = (
                pc.index_in(nodes * vocab_size + symbols[starts + depth], self.edges)
                .fill_null(NONE)
                .to_numpy()
            )
            starts = starts[edges != NONE]
            nodes = self.nodes[edges[edges != NONE]]
            depth = depth + 1
            longest_match[starts[nodes < vocab_size]] = nodes[nodes < vocab_size]
        return longest_match


@dataclass(frozen=True)
class TokenAutomaton:
    """Compressed transition tables for the tokenization DFA.

    ``destinations`` maps each token to its target state, if any, and ``columns`` to its index in the label ordering.
    ``bounds`` holds the alternating starts and ends of blocked intervals in the row-major (state, column) table.
    """

    destinations: np.ndarray
    columns: np.ndarray
    bounds: np.ndarray
    labels: Labels

    def has_arc(self, states: np.ndarray | int, tokens: np.ndarray | int) -> np.ndarray:
        """Check whether each state has an outgoing transition on the corresponding token."""
        bound_index = self.bounds.searchsorted(
            states * (len(self.columns) + 1) + self.columns[tokens], "right"
        )
        return (bound_index % 2 == 0) & (self.destinations[tokens] != NONE)

    def paths(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the tokens on the unique accepting path for each word ``symbols[offsets[i]:offsets[i + 1]]``.

        The search tries longer tokens first and backtracks at dead ends. Only one path reaches any position, so no
        position is entered twice and the running time is linear in the word length.
        """
        longest_match = np.append(self.labels.longest(symbols, offsets[1:]), NONE)
        path_tokens = np.full(len(symbols) + 1, NONE, np.int32)
        spans = np.column_stack([offsets[:-1], offsets[1:]])[np.diff(offsets) > 0]
        for start, end in self._walk_abreast(
            spans, longest_match, path_tokens
        ).tolist():
            self._walk_alone(start, end, longest_match, path_tokens)
        ends = np.flatnonzero(path_tokens != NONE)
        return pa.ListArray.from_arrays(
            pa.array(ends.searchsorted(offsets, "right"), pa.int32()), path_tokens[ends]
        )

    def _walk_alone(
        self, start: int, end: int, longest_match: np.ndarray, path_tokens: np.ndarray
    ) -> None:
        """Tokenize a single word, recording each token in ``path_tokens`` at its end position."""
        path_tokens[start + 1 : end + 1] = NONE
        position, token = start, longest_match[start]
        while position < end:
            if token == NONE:
                token, path_tokens[position] = path_tokens[position], NONE
                position = position - self.labels.lengths[token]
                token = self.labels.shorter[token]
            elif self.has_arc(
                (
                    START_STATE
                    if position == start
                    else self.destinations[path_tokens[position]]
                ),
                token,
            ):
                position += self.labels.lengths[token]
                path_tokens[position], token = token, longest_match[position]
            else:
                token = self.labels.shorter[token]

    def _walk_abreast(
        self, spans: np.ndarray, longest_match: np.ndarray, path_tokens: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized ``_walk_alone`` over many words, returning the spans of the few left unfinished."""
        positions = spans[:, 0].astype(np.int64)
        tokens = longest_match[positions]
        while len(spans) >= _MIN_VECTORIZED_BATCH:
            backtracking = tokens == NONE
            states = np.where(
                positions == spans[:, 0],
                START_STATE,
                self.destinations[path_tokens[positions]],
            )
            advancing = self.has_arc(states, tokens) & ~backtracking
            tokens[backtracking] = path_tokens[positions[backtracking]]
            path_tokens[positions[backtracking]] = NONE
            positions += self.labels.lengths[tokens] * (
                advancing.astype(np.int8) - backtracking
            )
            path_tokens[positions[advancing]] = tokens[advancing]
            tokens = np.where(
                advancing, longest_match[positions], self.labels.shorter[tokens]
            )
            unfinished = positions < spans[:, 1]
            spans = spans[unfinished]
            positions = positions[unfinished]
            tokens = tokens[unfinished]
        return spans


def compile_merges(merges: Sequence[Merge], vocab_size: int) -> TokenAutomaton:
    """Compile (left, right, merged) rules, given in priority order, into a DFA over token IDs below ``vocab_size``."""
    _validate_merges(merges)
    columns, interval_ends = _order_labels(merges, vocab_size)

    destinations = [START_STATE] * vocab_size
    parents = [START_STATE]
    blocked_starts = [0]
    blocked_ends = [0]
    for (left, right, merged), interval_end in zip(merges, interval_ends):
        destinations[merged] = destinations[right]
        parents.append(destinations[left])
        blocked_starts.append(columns[right])
        blocked_ends.append(interval_end)
        destinations[left] = len(parents) - 1

    state_tables = [
        np.array(table) for table in (parents, blocked_starts, blocked_ends)
    ]
    bounds = _build_state_bounds(np.unique(destinations), *state_tables, vocab_size)
    for (left, right, merged), is_redundant in zip(
        merges, _find_redundant_merges(*state_tables)[1:].tolist()
    ):
        if is_redundant or NONE in (destinations[left], destinations[right]):
            destinations[merged] = NONE
    return TokenAutomaton(
        np.array(destinations),
        np.array(columns),
        bounds,
        _build_label_trie(merges, vocab_size),
    )


def _validate_merges(merges: Sequence[Merge]) -> None:
    pending = {merged for _, _, merged in merges}
    for left, right, merged in merges:
        if left in pending or right in pending or merged not in pending:
            raise ValueError(
                "every token must be made by one merge, before any merge uses it"
            )
        pending.remove(merged)


def _order_labels(
    merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the exclusive end of each merge's blocked interval.

    A state that blocks v also blocks every token that later merges build by extending v to the right. Each token is
    therefore followed by its extensions, latest merge first, and the same ordering applies recursively.
    """
    widths = [1] * vocab_size
    offsets = {}
    blocked_widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = widths[left]
        widths[left] += widths[merged]
        blocked_widths.append(widths[right])

    columns, next_column = [0] * vocab_size, 0
    for token in range(vocab_size):
        if token not in offsets:
            columns[token], next_column = next_column, next_column + widths[token]
    for left, _, merged in merges:
        columns[merged] = columns[left] + offsets[merged]
    return columns, [
        columns[right] + width
        for (_, right, _), width in zip(merges, reversed(blocked_widths))
    ]


def _find_redundant_merges(
    parents: np.ndarray, blocked_starts: np.ndarray, blocked_ends: np.ndarray
) -> np.ndarray:
    """Flag each state whose merge adds no transition because an earlier merge already blocked its token pair."""
    is_redundant = np.zeros(len(parents), bool)
    states = np.arange(len(parents))
    ancestors = parents
    while (active := ancestors != START_STATE).any():
        states = states[active]
        ancestors = ancestors[active]
        column = blocked_starts[states]
        is_redundant[
            states[
                (blocked_starts[ancestors] <= column)
                & (column < blocked_ends[ancestors])
            ]
        ] = True
        ancestors = parents[ancestors]
    return is_redundant


def _build_state_bounds(
    states: np.ndarray,
    parents: np.ndarray,
    blocked_starts: np.ndarray,
    blocked_ends: np.ndarray,
    vocab_size: int,
) -> np.ndarray:
    """Build the bounds of each reachable state by merging its blocked interval with those of its ancestors."""
    row_width = vocab_size + 1
    starts = [np.empty(0, np.int64)]
    ends = [np.empty(0, np.int64)]
    ancestors = states
    while (active := ancestors != START_STATE).any():
        states = states[active]
        ancestors = ancestors[active]
        starts.append(states * row_width + blocked_starts[ancestors])
        ends.append(states * row_width + blocked_ends[ancestors])
        ancestors = parents[ancestors]

    starts = np.sort(np.concatenate(starts))
    ends = np.sort(np.concatenate(ends))
    gaps = starts[1:] > ends[:-1]
    return np.column_stack(
        [np.append(starts[:1], starts[1:][gaps]), np.append(ends[:-1][gaps], ends[-1:])]
    ).ravel()


def _build_label_trie(merges: Sequence[Merge], vocab_size: int) -> Labels:
    token_symbols = [(token,) for token in range(vocab_size)]
    for left, right, merged in merges:
        token_symbols[merged] = token_symbols[left] + token_symbols[right]

    trie = {}
    longest_prefix = np.full(vocab_size, NONE)
    for token in sorted(
        (merged for _, _, merged in merges),
        key=lambda merged: len(token_symbols[merged]),
    ):
        node, *middle, last = token_symbols[token]
        longest_prefix[token] = node
        for symbol in middle:
            node = trie.setdefault(node * vocab_size + symbol, vocab_size + len(trie))
            if node < vocab_size:
                longest_prefix[token] = node
        trie[node * vocab_size + last] = token
    lengths = np.array([len(symbols) for symbols in token_symbols])
    return Labels(
        lengths,
        longest_prefix,
        pa.array(list(trie), pa.int64()),
        np.array(list(trie.values()), np.int64),
    )
