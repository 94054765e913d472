"""Linear-time byte-pair encoding, using a table of the last token of every prefix.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, that
is, encoding the pair's text alone yields the same two tokens. Of the pieces that end at a position,
exactly one is therefore compatible with the last token before it, so no merges need to be applied.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache, lru_cache, partial

import numpy as np

# Segments up to this length are encoded as a vectorised batch, one byte per step. Longer segments
# are encoded individually.
LOCKSTEP_BYTES = 64

# Pair compatibility is stored in a direct-mapped cache of prime size, backed by an LRU cache.
PAIR_SLOTS = 1_048_573
CACHED_PAIRS = 2**18

NO_MERGE_SCORE = -math.inf

Pieces = Mapping[int, tuple[str, float]]
MergeHistory = list[tuple[str, str, float]]


def _build_automaton(
    vocab: Mapping[bytes, int], no_token: int
) -> tuple[np.ndarray, ...]:
    """Build an Aho-Corasick automaton as lookup tables.

    Returns the transitions by state and byte, each state's longest match, and for each token the
    longest token that is a proper suffix of it.
    """
    prefixes = {piece[:end] for piece in vocab for end in range(len(piece) + 1)} | {b""}
    states = {prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))}
    depths = np.array(list(map(len, states)))
    parents = np.array([states[prefix[:-1]] for prefix in states])
    labels = np.array([prefix[-1] if prefix else 0 for prefix in states])
    longest_match = np.array([vocab.get(prefix, no_token) for prefix in states])
    transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    suffix_links = np.full(no_token + 1, no_token)
    for depth in range(1, depths.max() + 1):
        level = np.flatnonzero(depths == depth)
        failure_links = transitions[parents[level], labels[level]]
        transitions[parents[level], labels[level]] = level
        transitions[level] = transitions[failure_links]
        is_piece = longest_match[level] != no_token
        suffix_links[longest_match[level[is_piece]]] = longest_match[
            failure_links[is_piece]
        ]
        longest_match[level[~is_piece]] = longest_match[failure_links[~is_piece]]
    return transitions, longest_match, suffix_links


def _merge_history(
    pieces: Pieces, scores: Mapping[str, float], token: int
) -> MergeHistory:
    """Return the first symbol, last symbol and next merge score at each step of forming a piece.

    The result is empty if the piece is unreachable: merging its characters does not produce it, so
    it never appears in an encoding.
    """
    symbols, steps = list(pieces[token][0]), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(a + b, NO_MERGE_SCORE) for a, b in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores)
        if best_score == NO_MERGE_SCORE:
            return []
        steps.append((symbols[0], symbols[-1], best_score))
        pos = merge_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*steps, (symbols[0], symbols[0], NO_MERGE_SCORE)]


def _is_compatible_pair(
    history: Callable[[int], MergeHistory],
    scores: Mapping[str, float],
    no_token: int,
    pair: int,
) -> bool:
    """Check whether both tokens in `left << 31 | right` form before any merge across their boundary."""
    left, right = divmod(pair, 2**31)
    if no_token in (left, right):
        return right == no_token or bool(history(right))
    if not history(right):
        return False
    left_steps = iter(history(left))
    right_steps = iter(history(right))
    _, left_symbol, left_score = next(left_steps)
    right_symbol, _, right_score = next(right_steps)
    while True:
        boundary_score = scores.get(left_symbol + right_symbol, NO_MERGE_SCORE)
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if right_score > left_score:
            right_symbol, _, right_score = next(right_steps)
        elif left_score > NO_MERGE_SCORE:
            _, left_symbol, left_score = next(left_steps)
        else:
            return True


class PrefixTableEncoder:
    """BPE encoder for UTF-8 text. Pieces merge by descending score, leftmost first on ties."""

    def __init__(self, pieces: Pieces, byte_ids: Sequence[int]):
        self._byte_ids = np.array(byte_ids, np.int32)
        # Sentinel id for the position before a segment, and for bytes at which no piece ends.
        self._no_token = max(pieces, default=0) + 1
        vocab = {piece.encode(): token for token, (piece, _) in pieces.items()}
        self._moves, self._longest, self._shorter = _build_automaton(
            vocab, self._no_token
        )
        self._lengths = np.ones(self._no_token + 1, np.int64)
        self._lengths[list(vocab.values())] = list(map(len, vocab))
        # The caches do not reference the encoder, so no reference cycle delays freeing its tables.
        scores = dict(pieces.values())
        history = cache(partial(_merge_history, pieces, scores))
        check_pair = partial(_is_compatible_pair, history, scores, self._no_token)
        self._is_compatible = lru_cache(CACHED_PAIRS)(check_pair)
        self._verdicts = np.full(PAIR_SLOTS, -1)

    def _are_compatible(self, pairs: np.ndarray) -> np.ndarray:
        """Check a batch of pairs for compatibility. Most hit a cache slot holding the pair and result."""
        entries = self._verdicts[pairs % PAIR_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = unique_pairs << 1 | list(
                map(self._is_compatible, unique_pairs.tolist())
            )
            self._verdicts[unique_pairs % PAIR_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _walk_together(self, data, last_tokens, is_token_end, starts, stops) -> None:
        """Fill the prefix table for a batch of segments, then backtrack to mark token ends."""
        positions = starts
        limits = stops
        states = np.zeros(len(starts), np.int64)
        while len(positions):
            states = self._moves[states, data[positions]]
            pending, tokens = positions, self._longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                prev_tokens = last_tokens[pending - self._lengths[tokens]]
                incompatible = np.flatnonzero(
                    ~self._are_compatible(prev_tokens << 31 | tokens)
                )
                pending = pending[incompatible]
                tokens = self._shorter[tokens[incompatible]]
            active = np.flatnonzero(positions + 1 < limits)
            positions = positions[active] + 1
            limits = limits[active]
            states = states[active]
        positions = stops - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]

    def _walk_alone(
        self, data, last_tokens, is_token_end, start: int, stop: int
    ) -> None:
        """Scalar version of `_walk_together` for one segment, avoiding an array operation per byte."""
        state, get_length = 0, self._lengths.item
        for pos in range(start, stop):
            state = self._moves.item(state, data.item(pos))
            token = self._longest.item(state)
            while not self._is_compatible(
                last_tokens.item(pos - get_length(token)) << 31 | token
            ):
                token = self._shorter.item(token)
            last_tokens[pos] = token
        while stop > start:
            is_token_end[stop - 1] = True
            stop -= get_length(last_tokens.item(stop - 1))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty segments and return the token ids and per-segment offsets."""
        data = np.insert(data, offsets[:-1], 0)
        padded_offsets = offsets + np.arange(len(offsets))
        starts = padded_offsets[:-1] + 1
        stops = padded_offsets[1:]
        last_tokens = np.full(len(data), self._no_token)
        is_token_end = np.zeros(len(data), bool)
        is_short = stops - starts <= LOCKSTEP_BYTES
        self._walk_together(
            data, last_tokens, is_token_end, starts[is_short], stops[is_short]
        )
        for start, stop in zip(starts[~is_short].tolist(), stops[~is_short].tolist()):
            self._walk_alone(data, last_tokens, is_token_end, start, stop)
        ends = np.flatnonzero(is_token_end)
        ids = np.where(
            last_tokens[ends] == self._no_token,
            self._byte_ids[data[ends]],
            last_tokens[ends],
        )
        return ids.astype(np.int32), np.searchsorted(ends, padded_offsets)
