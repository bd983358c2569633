"""Run a finite-state transducer over a long symbol array without a per-symbol loop.

A symbol acts on the states as a function, and functions compose
associatively.  The few functions that any symbol string can amount to are
listed once, with their composition table, so that a string's effect is one
small number.  The input is cut into chunks; every chunk's effect is found for
all chunks at once, a prefix scan composes them into each chunk's entry state,
and the outputs of all transitions follow.
"""

from __future__ import annotations

import numpy as np

CHUNK = 256


class Transducer:
    """``step[state][symbol]`` is the next state, ``emit[state][symbol]`` the output."""

    def __init__(self, step: np.ndarray, emit: np.ndarray):
        states, self.symbols = step.shape
        maps = {tuple(range(states)): 0}
        queue = list(maps)
        for f in queue:
            for c in range(self.symbols):
                g = tuple(int(step[s, c]) for s in f)
                if g not in maps:
                    maps[g] = len(maps)
                    queue.append(g)
        self.state_of = np.array(queue, np.uint8)
        self.then_symbol = np.array([[maps[tuple(int(step[s, c]) for s in f)]
                                      for c in range(self.symbols)] for f in queue], np.uint16).ravel()
        self.compose = np.array([[maps[tuple(g[s] for s in f)] for g in queue] for f in queue], np.uint16)
        self.emit = np.ascontiguousarray(emit, np.uint8).ravel()

    def run(self, symbols: np.ndarray, start: int = 0) -> np.ndarray:
        """The output of every transition when reading ``symbols`` from state ``start``."""
        n = len(symbols)
        chunks = max(1, -(-n // CHUNK))
        columns = np.zeros(chunks * CHUNK, np.uint8)
        columns[:n] = symbols
        columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T)
        before = np.empty((CHUNK, chunks), np.uint16)
        effect = np.zeros(chunks, np.uint16)
        for j in range(CHUNK):
            before[j] = effect
            effect = self.then_symbol.take(effect * np.uint16(self.symbols) + columns[j])
        entry = self._entry_states(effect, start)
        state = self.state_of[before, entry]
        out = self.emit.take(state * np.uint8(self.symbols) + columns)
        return out.T.reshape(-1)[:n]

    def _entry_states(self, effect: np.ndarray, start: int) -> np.ndarray:
        """Each chunk's state on entry: a prefix scan that doubles its reach at every step."""
        reach = 1
        while reach < len(effect):
            effect = np.concatenate([effect[:reach], self.compose[effect[:-reach], effect[reach:]]])
            reach *= 2
        return np.concatenate([[start], self.state_of[effect[:-1], start]]).astype(np.uint8)
