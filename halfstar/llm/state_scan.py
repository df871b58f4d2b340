"""Run a deterministic transducer over all chunks of a text in parallel rather than sequentially.

Each chunk maps an entry state to an exit state and an emitted count. These maps compose associatively, so they can be
combined with a parallel prefix scan (Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014).
A chunk's map is evaluated only for the possible exit states of the previous chunk.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from typing import Protocol

import numpy as np

from halfstar.llm.arrays import find, lengths_to_offsets

CHUNK_BYTES = 128

_GUESS_BYTES = 16
_MAX_LOOKAHEAD_CHUNKS = 1024
_COUNT_BITS = 10
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_STATE_BITS = 32
_START_STATE = 1


class Transducer(Protocol):
    start: Hashable

    def step(self, state: Hashable, byte: int) -> tuple[Hashable, int]: ...


class TransitionTable:
    """Array-backed transition table that compiles each of a transducer's transitions lazily, on first use.

    An entry holds the next state id and the emitted count, or 0 if not yet compiled. Columns are allocated only for
    byte values seen so far.
    """

    def __init__(self, transducer: Transducer):
        self._step = transducer.step
        self._states: list[Hashable] = [None, transducer.start]
        self._numbers = {transducer.start: _START_STATE}
        self._bytes = b""
        self._entries = np.zeros((0, 0), np.uint32)

    @property
    def n_states(self) -> int:
        return len(self._numbers)

    def totals(
        self, inputs: Sequence[bytes], padding: bytes, chunk_bytes: int = CHUNK_BYTES
    ) -> np.ndarray:
        """Return the count each non-empty input emits from the start state. Trailing ``padding`` must emit nothing."""
        n_chunks = np.array([-(-len(data) // chunk_bytes) for data in inputs])
        padded = b"".join(
            data.ljust(n * chunk_bytes, padding) for data, n in zip(inputs, n_chunks)
        )
        chunks = self._as_columns(padded).reshape(-1, chunk_bytes)
        offsets = lengths_to_offsets(n_chunks)
        is_last = np.zeros(len(chunks), bool)
        is_last[offsets[1:] - 1] = True

        # A chunk's suffix almost always determines its exit state. Mispredictions add extra entries to the map.
        predicted_states = np.roll(
            self._run(np.full(len(chunks), _START_STATE), chunks[:, -_GUESS_BYTES:])[0],
            1,
        )
        predicted_states[offsets[:-1]] = _START_STATE
        pending_keys = predicted_keys = _keys(np.arange(len(chunks)), predicted_states)
        results, extra_keys, lookahead = [], set(), 1
        while len(pending_keys):
            chunk_idx, entry_states = np.divmod(pending_keys, 1 << _STATE_BITS)
            exit_states, emitted = self._run(entry_states, chunks[chunk_idx])
            next_keys = np.where(
                is_last[chunk_idx], -1, _keys(chunk_idx + 1, exit_states)
            )
            results.append((pending_keys, next_keys, emitted))
            missing_keys = (
                set(next_keys[find(predicted_keys, next_keys) < 0].tolist())
                - extra_keys
                - {-1}
            )
            # Unpredicted states recur throughout long runs of one pattern, so try them with a growing lookahead.
            lookahead_keys = np.fromiter(missing_keys, np.int64)[:, None] + _keys(
                np.arange(lookahead), 0
            )
            pending_keys = np.fromiter(
                set(lookahead_keys[lookahead_keys < _keys(len(chunks), 0)].tolist())
                - extra_keys,
                np.int64,
            )
            extra_keys.update(pending_keys.tolist())
            lookahead = min(2 * lookahead, _MAX_LOOKAHEAD_CHUNKS)

        entry_keys, exit_keys, counts = np.hstack(results)
        order = np.argsort(entry_keys)
        totals = sum_along_chains(
            find(entry_keys[order], exit_keys[order]), counts[order]
        )
        return totals[find(entry_keys[order], _keys(offsets[:-1], _START_STATE))]

    def _as_columns(self, data: bytes) -> np.ndarray:
        self._bytes += bytes(sorted(set(data.translate(None, self._bytes))))
        self._make_room()
        return np.frombuffer(
            data.translate(
                bytes.maketrans(self._bytes, bytes(range(len(self._bytes))))
            ),
            np.uint8,
        )

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their entry states, returning the exit states and emitted counts."""
        emitted = np.zeros(len(states), np.int64)
        for columns in np.ascontiguousarray(chunks.T):
            entries = self._entries.take(states * self._entries.shape[1] + columns)
            if not entries.all():
                missing = np.flatnonzero(entries == 0)
                self._compile(
                    set(zip(states[missing].tolist(), columns[missing].tolist()))
                )
                entries[missing] = self._entries[states[missing], columns[missing]]
            emitted += entries & _COUNT_MASK
            states = (entries >> _COUNT_BITS).astype(np.int64)
        return states, emitted

    def _compile(self, transitions: set[tuple[int, int]]) -> None:
        for state_id, column in transitions:
            next_state, emitted = self._step(
                self._states[state_id], self._bytes[column]
            )
            next_state_id = self._numbers.setdefault(next_state, len(self._states))
            if next_state_id == len(self._states):
                self._states.append(next_state)
            self._entries[state_id, column] = next_state_id << _COUNT_BITS | emitted
        self._make_room()

    def _make_room(self) -> None:
        n_rows, n_columns = self._entries.shape
        n_extra_rows = (
            len(self._states) * 5 // 4 - n_rows if len(self._states) > n_rows else 0
        )
        if n_extra_rows or len(self._bytes) > n_columns:
            self._entries = np.pad(
                self._entries, [(0, n_extra_rows), (0, len(self._bytes) - n_columns)]
            )


def sum_along_chains(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``counts`` from each map entry to the end of its chain, which is marked by a successor of -1.

    Uses pointer jumping: each step composes every map with its successor, doubling the number of chunks it covers.
    """
    successors = successors.copy()
    totals = counts.copy()
    while len(active_idx := np.flatnonzero(successors >= 0)):
        next_idx = successors[active_idx]
        totals[active_idx] += totals[next_idx]
        successors[active_idx] = successors[next_idx]
    return totals


def _keys(chunk_idx: np.ndarray, states: np.ndarray | int) -> np.ndarray:
    return chunk_idx << _STATE_BITS | states
