"""A minimal acyclic finite-state transducer from a word's bytes to its token ids (Mihov and Maurel, 2001).

Ids are emitted on the earliest arc that determines them. The remaining output of a state then
depends only on the rest of the word, so words with a common suffix share their trailing states.
"""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from tendertrace.llm.arrays import to_list_array, lengths_to_offsets, ranges
from tendertrace.llm.words import to_utf8_buffers

# This byte never occurs in UTF-8, so it can label the end-of-word arc.
END_MARKER = 0xFF
# Each state's arc labels are a 256-bit bitmap, stored in four 64-bit cells.
CELLS, CELL_BITS = 4, 64


@dataclass(frozen=True)
class Lexicon:
    """A transducer stored as flat arrays, with arcs ordered by state and label. The last state is the start state."""

    labels: np.ndarray
    first_arc: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[str, Sequence[int]]) -> "Lexicon":
        """Build a transducer that maps each word in ``entries`` to its token ids and rejects all other words."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            words: list[tuple[bytes, tuple]], depth: int
        ) -> tuple[int, tuple]:
            """Return the state reached after the ``depth``-byte common prefix of ``words``, and the ids emitted."""
            if depth == len(words[0][0]):
                return 0, words[0][1]
            branches = groupby(words, lambda entry: entry[0][depth])
            arcs = [
                (label, *build_state(list(branch), depth + 1))
                for label, branch in branches
            ]
            common_ids = (
                os.path.commonprefix([ids for _, _, ids in arcs]) if depth else ()
            )
            state = tuple(
                (label, target, ids[len(common_ids) :]) for label, target, ids in arcs
            )
            return states.setdefault(state, len(states)), common_ids

        if entries:
            build_state(
                sorted(
                    (word.encode() + bytes([END_MARKER]), tuple(ids))
                    for word, ids in entries.items()
                ),
                0,
            )
        cells = [0] * (CELLS * len(states))
        for state, state_id in states.items():
            for label, _, _ in state:
                cells[CELLS * state_id + label // CELL_BITS] |= 1 << label % CELL_BITS
        labels = np.array(cells, np.uint64)
        arcs = [arc for state in states for arc in state]
        return cls(
            labels=labels,
            first_arc=lengths_to_offsets(np.bitwise_count(labels)).astype(np.int32),
            targets=np.array([target for _, target, _ in arcs], np.int32),
            output_offsets=lengths_to_offsets([len(ids) for _, _, ids in arcs]).astype(
                np.int32
            ),
            outputs=np.array([token for _, _, ids in arcs for token in ids], np.int32),
        )

    @classmethod
    def map_file(cls, path: str) -> "Lexicon":
        """Memory-map a file written from `to_bytes`, so that all workers on an executor share one copy."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(
            **{name: batch[name].values.to_numpy() for name in batch.schema.names}
        )

    def to_bytes(self) -> bytes:
        """Serialise the arrays as a single uncompressed Arrow IPC file."""
        batch = pa.record_batch(
            {
                name: to_list_array(array, [len(array)])
                for name, array in vars(self).items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @property
    def n_states(self) -> int:
        return len(self.labels) // CELLS

    def look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids, or an empty list if unknown. Vectorised across words, one byte per step."""
        data, offsets = to_utf8_buffers(words)
        data = np.insert(data, offsets[1:], END_MARKER)
        active_words = np.arange(len(words))
        positions = offsets[:-1] + active_words
        states = np.full(len(words), self.n_states - 1)
        path = np.zeros(len(data), np.int32)
        accepted = np.zeros(len(words), bool)
        while len(active_words):
            labels = data[positions]
            cells = states * CELLS + labels // CELL_BITS
            bitmap = self.labels[cells]
            bit = np.uint64(1) << labels % CELL_BITS
            arcs = self.first_arc[cells] + np.bitwise_count(bitmap & (bit - 1))
            has_arc = bitmap & bit != 0
            path[positions] = arcs
            accepted[active_words[has_arc & (labels == END_MARKER)]] = True
            remaining = np.flatnonzero(has_arc & (labels != END_MARKER))
            active_words = active_words[remaining]
            positions = positions[remaining] + 1
            states = self.targets[arcs[remaining]]

        n_arcs = np.diff(offsets) + 1
        arcs = path[np.repeat(accepted, n_arcs)]
        starts = self.output_offsets[arcs]
        n_ids = self.output_offsets[arcs + 1] - starts
        id_offsets = lengths_to_offsets(n_ids)[lengths_to_offsets(n_arcs * accepted)]
        return pa.LargeListArray.from_arrays(
            id_offsets, self.outputs[ranges(starts, n_ids)]
        )
