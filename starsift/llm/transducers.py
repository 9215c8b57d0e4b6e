"""Byte-level BPE token counting with two deterministic finite-state transducers.

The splitter reads character classes and marks the pre-token boundaries defined by the tokenizer's
split pattern. The counter reads each pre-token's bytes, and each transition emits the number of
tokens it finalizes. Both are vectorized across chunks. Each chunk is summarized as a map from entry
state to exit state, and a prefix scan over these maps computes every chunk's entry state.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starsift.llm.arrays import (
    decode_code_points,
    chunk_rows,
    row_slices,
    to_binary,
    to_bytes,
)

CHUNK_SIZE = 128
MAX_TRANSITIONS = 400_000
BYTES_PER_RUN = 1 << 17


class CharClass(IntEnum):
    """Character classes, with dedicated ones for the letters in 's 't 'm 'd 're 've and 'll."""

    SPACE, BLANK, QUOTE, STMD, RV, E, L, LETTER, NUMBER, OTHER = range(10)


class SplitterState(IntEnum):
    """Splitter state within the current pre-token. ``BLANK`` is any whitespace except a space."""

    START, SPACE, BLANK, QUOTE, QUOTE_RV, QUOTE_L, LETTERS, NUMBERS, OTHERS = range(9)


CONTRACTION_LETTERS = {
    "stmd": CharClass.STMD,
    "rv": CharClass.RV,
    "e": CharClass.E,
    "l": CharClass.L,
}
CUT_HERE, CUT_BEFORE_PREVIOUS = 1, 2
UNSEEN = 255

END_OF_PIECE = 256
SYMBOL_BITS, COUNT_BITS = 9, 24


def compute_entry_states(state_maps: np.ndarray) -> np.ndarray:
    """Return the entry state of each chunk, given that the first starts in state 0.

    ``state_maps[chunk, state]`` is the chunk's exit state. Map composition is associative, so a
    prefix scan computes the map of every prefix in a logarithmic number of vectorized steps.
    """
    prefixes, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        prefixes[stride:] = np.take_along_axis(
            prefixes[stride:], prefixes[:-stride], axis=1
        )
        stride *= 2
    return np.append(0, prefixes[:, 0])[:-1]


class ByteLevelSplitter:
    r"""Splits texts into pre-tokens matching the byte-level split pattern::

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    Lookahead is implemented by delaying output by one character. The first character of each text
    is encoded as a separate input symbol that resets the state.
    """

    def __init__(self):
        transitions = [
            _splitter_transition(SplitterState.START if is_first else state, kind)
            for is_first in (False, True)
            for kind in CharClass
            for state in SplitterState
        ]
        self._targets, self._outputs = np.array(transitions, np.uint8).T.copy()
        self._kinds = np.full(0x110000, UNSEEN, np.uint8)

    def cuts(self, utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-token boundaries in all texts."""
        code_points, positions = decode_code_points(utf8)
        symbols = np.zeros((len(code_points) // CHUNK_SIZE + 1) * CHUNK_SIZE, np.uint8)
        symbols[: len(code_points)] = self._classify(code_points)
        symbols[np.searchsorted(positions, offsets)] += len(CharClass)
        table_rows = (
            (symbols * np.uint8(len(SplitterState))).reshape(-1, CHUNK_SIZE).T.copy()
        )

        state_maps = np.arange(len(SplitterState), dtype=np.uint8)[:, None]
        for rows in table_rows:
            state_maps = self._targets.take(state_maps + rows)
        states = compute_entry_states(state_maps.T).astype(np.uint8)
        outputs = np.empty_like(table_rows)
        for step, rows in enumerate(table_rows):
            transitions = states + rows
            states, outputs[step] = self._targets.take(transitions), self._outputs.take(
                transitions
            )

        outputs = outputs.T.ravel()[: len(positions)]
        is_boundary = (outputs & CUT_HERE) > 0
        is_boundary[:-1] |= (outputs[1:] & CUT_BEFORE_PREVIOUS) > 0
        return positions[is_boundary]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        kinds = self._kinds[code_points]
        unseen = np.unique(code_points[kinds == UNSEEN])
        self._kinds[unseen] = [_classify_char(chr(code_point)) for code_point in unseen]
        return self._kinds[code_points] if len(unseen) else kinds


def _classify_char(character: str) -> CharClass:
    """Classify using the tokenizer's own regex, whose Unicode version may differ from Python's."""
    for letters, kind in {
        " ": CharClass.SPACE,
        "'": CharClass.QUOTE,
        **CONTRACTION_LETTERS,
    }.items():
        if character in letters:
            return kind
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for example, kind in {
        "a": CharClass.LETTER,
        "1": CharClass.NUMBER,
        "!": CharClass.OTHER,
    }.items():
        if len(pre_tokenize(example + character)) == 1:
            return kind
    return CharClass.BLANK


def _splitter_transition(
    state: SplitterState, kind: CharClass
) -> tuple[SplitterState, int]:
    """Return the splitter's next state and boundary flags for a character of class ``kind``."""
    run_state = {
        CharClass.SPACE: SplitterState.SPACE,
        CharClass.BLANK: SplitterState.BLANK,
        CharClass.NUMBER: SplitterState.NUMBERS,
        CharClass.OTHER: SplitterState.OTHERS,
        CharClass.QUOTE: SplitterState.OTHERS,
    }.get(kind, SplitterState.LETTERS)
    state_after_split = SplitterState.QUOTE if kind is CharClass.QUOTE else run_state
    match state, kind:
        case (
            SplitterState.SPACE | SplitterState.BLANK,
            CharClass.SPACE | CharClass.BLANK,
        ):
            return run_state, 0
        case SplitterState.SPACE, _:
            return run_state, CUT_BEFORE_PREVIOUS
        case SplitterState.BLANK, _:
            return state_after_split, CUT_BEFORE_PREVIOUS | CUT_HERE
        case (
            (SplitterState.QUOTE, CharClass.STMD)
            | (SplitterState.QUOTE_RV, CharClass.E)
            | (SplitterState.QUOTE_L, CharClass.L)
        ):
            return SplitterState.START, 0
        case SplitterState.QUOTE, CharClass.RV:
            return SplitterState.QUOTE_RV, 0
        case SplitterState.QUOTE, CharClass.L:
            return SplitterState.QUOTE_L, 0
        case SplitterState.QUOTE, CharClass.QUOTE | CharClass.OTHER:
            return SplitterState.OTHERS, 0
        case SplitterState.QUOTE_RV | SplitterState.QUOTE_L, _:
            next_state, flags = _splitter_transition(SplitterState.LETTERS, kind)
            return next_state, flags | CUT_BEFORE_PREVIOUS
    return (run_state, 0) if state is run_state else (state_after_split, CUT_HERE)


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class BpeTokenCounter:
    """Counts the BPE tokens in each pre-token, given ``merges`` in descending priority order.

    A state is the bytes since the last finalized token boundary, which no further input can change.
    There are too many states to enumerate, so transitions are compiled lazily and the cache is
    cleared when it exceeds ``MAX_TRANSITIONS``. Neither affects the counts.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._token_beginnings = {
            token[:end] for token in tokens for end in range(len(token))
        }
        self._start_afresh()

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each non-empty pre-token."""
        data, offsets = to_bytes(pretokens)
        is_long = np.diff(offsets) > CHUNK_SIZE
        counts = np.zeros(len(pretokens), np.int64)
        counts[~is_long] = self._run(pretokens.filter(~is_long))[1]
        if is_long.any():
            counts[is_long] = self._count_in_chunks(pretokens.filter(is_long))
        return counts

    def _count_in_chunks(self, pretokens: pa.Array) -> np.ndarray:
        """Count tokens in chunks. Each state map only needs the previous chunk's exit states."""
        data, offsets = to_bytes(pretokens)
        chunk_offsets, pretoken_indices = chunk_rows(offsets, CHUNK_SIZE)
        is_last_chunk = np.append(np.diff(pretoken_indices) > 0, True)
        chunks = list(
            zip(to_binary(data, chunk_offsets).to_pylist(), is_last_chunk.tolist())
        )
        state_maps = self._state_maps(chunks)
        exit_states = {
            chunk: sorted({state for state, _ in state_maps[chunk].values()})
            for chunk in state_maps
        }

        shape = (len(chunks), max(map(len, exit_states.values())))
        targets = np.zeros(shape, np.int64)
        counts = np.zeros(shape, np.int64)
        for row, chunk in enumerate(chunks):
            for column, entry in enumerate(exit_states[chunks[row - 1]]):
                state, counts[row, column] = state_maps[chunk][entry]
                targets[row, column] = exit_states[chunk].index(state)
        return np.bincount(
            pretoken_indices,
            counts[np.arange(len(chunks)), compute_entry_states(targets)],
        )

    def _state_maps(self, chunks: list[tuple[bytes, bool]]) -> dict:
        """Map each distinct chunk's possible entry states to an exit state and token count."""
        successors = defaultdict(set)
        state_maps = defaultdict(dict)
        for chunk, successor in zip(chunks, chunks[1:]):
            successors[chunk].add(successor)
        worklist = [(chunk, b"") for chunk in set(chunks)]
        while worklist:
            texts, is_last_chunk, entry_states = zip(
                *[(*chunk, entry) for chunk, entry in worklist]
            )
            exit_states, counts = self._run(
                pa.array(texts), np.array(is_last_chunk), entry_states
            )
            for (chunk, entry), state, count in zip(worklist, exit_states, counts):
                state_maps[chunk][entry] = state, count
            chunk_exits = {
                (chunk, state) for (chunk, _), state in zip(worklist, exit_states)
            }
            next_entries = {
                (next_chunk, state)
                for chunk, state in chunk_exits
                for next_chunk in successors[chunk]
            }
            worklist = [
                (chunk, entry)
                for chunk, entry in next_entries
                if entry not in state_maps[chunk]
            ]
        return state_maps

    def _run(
        self,
        chunks: pa.Array,
        is_last_chunk: np.ndarray | None = None,
        entry_states: Sequence[bytes] = (),
    ) -> tuple[list[bytes], np.ndarray]:
        """Return chunk exit states and token counts. By default, each chunk is a full pre-token."""
        data, offsets = to_bytes(chunks)
        is_last_chunk = (
            np.ones(len(chunks), bool) if is_last_chunk is None else is_last_chunk
        )
        exit_states = []
        counts = np.zeros(len(chunks), np.int64)
        for rows in row_slices(offsets, BYTES_PER_RUN):
            if len(self._transitions) > MAX_TRANSITIONS:
                self._start_afresh()
            starts = offsets[:-1][rows]
            ends = offsets[1:][rows]
            states = np.zeros(len(starts), np.int64)
            if entry_states:
                states[:] = [self._numbers[entry] for entry in entry_states[rows]]
            active_rows = np.arange(len(starts))
            for step in range(int((ends - starts).max())):
                active_rows = active_rows[
                    starts[active_rows] + step < ends[active_rows]
                ]
                self._step(
                    states, counts[rows], active_rows, data[starts[active_rows] + step]
                )
            self._step(
                states, counts[rows], np.flatnonzero(is_last_chunk[rows]), END_OF_PIECE
            )
            exit_states += map(self._pending.__getitem__, states.tolist())
        return exit_states, counts

    def _step(
        self,
        states: np.ndarray,
        counts: np.ndarray,
        active_rows: np.ndarray,
        symbols: np.ndarray | int,
    ) -> None:
        keys, inverse = np.unique(
            states[active_rows] << SYMBOL_BITS | symbols, return_inverse=True
        )
        transitions = np.fromiter(
            map(self._transitions.__getitem__, keys.tolist()), np.int64
        )[inverse]
        states[active_rows] = transitions >> COUNT_BITS
        counts[active_rows] += transitions & (1 << COUNT_BITS) - 1

    def _start_afresh(self) -> None:
        self._pending = [b""]
        self._numbers = _MemoDict(self._add_state)
        self._numbers[b""] = 0
        self._transitions = _MemoDict(self._compile_transition)
        self._boundaries = _MemoDict(self._merge)

    def _add_state(self, pending: bytes) -> int:
        self._pending.append(pending)
        return len(self._pending) - 1

    def _compile_transition(self, key: int) -> int:
        """Return the next state and the number of finalized tokens, packed into one integer.

        For any continuation, the token containing the next byte must start at a suffix of the
        pending bytes that is also a token prefix, and the preceding bytes merge as they would in
        isolation. Boundaries common to all such cases are final.
        """
        state, symbol = divmod(key, 1 << SYMBOL_BITS)
        if symbol == END_OF_PIECE:
            return self._boundaries[self._pending[state]].bit_count() - 1
        pending = self._pending[state] + bytes([symbol])
        finalized_mask = -1
        for start in range(len(pending) + 1):
            if pending[start:] in self._token_beginnings:
                finalized_mask &= self._boundaries[pending[:start]]
        next_state = self._numbers[pending[finalized_mask.bit_length() - 1 :]]
        return next_state << COUNT_BITS | finalized_mask.bit_count() - 1

    def _merge(self, data: bytes) -> int:
        """Apply BPE to ``data`` alone and return a token boundary bitmask, including both ends."""
        get_rank, no_merge_rank = self._ranks.get, 1 << 29
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(pair, no_merge_rank) for pair in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), no_merge_rank)
        boundaries = 1
        for part in reversed(parts):
            boundaries = boundaries << len(part) | 1
        return boundaries
