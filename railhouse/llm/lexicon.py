"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte, or the end-of-word marker, and emits the common id prefix of all words
reachable through it. Emitting ids as early as possible lets words with a common suffix share their
trailing states. The transducer is stored as flat arrays in an Arrow file, so all workers on a host
memory-map a single copy.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from railhouse.llm import ragged

MAX_WORD_BYTES = 64

_END_OF_WORD = 256
# Number of 64-bit cells in the bitmap of a state's 257 possible labels.
_CELLS_PER_STATE = 5

_Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Build and serialise the transducer for distinct words of up to ``MAX_WORD_BYTES`` bytes."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(
        group: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Return the state id for words sharing the first ``depth`` bytes and ``n_emitted`` ids."""
        arcs = []
        for next_byte, subgroup in groupby(
            group, lambda entry: entry[0][depth : depth + 1]
        ):
            subgroup = list(subgroup)
            id_prefix = commonprefix([ids for _, ids in subgroup])
            target = (
                build_state(subgroup, depth + 1, len(id_prefix)) if next_byte else 0
            )
            arcs.append(
                (
                    next_byte[0] if next_byte else _END_OF_WORD,
                    id_prefix[n_emitted:],
                    target,
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted((word, tuple(ids)) for word, ids in entries), 0, 0)
    arcs = [arc for outgoing_arcs in states for arc in outgoing_arcs]
    sources = np.repeat(
        np.arange(len(states)), [len(outgoing_arcs) for outgoing_arcs in states]
    )
    cells, bit_masks = _bitmap_positions(
        sources, np.array([label for label, _, _ in arcs], np.int64)
    )
    bitmaps = np.zeros(len(states) * _CELLS_PER_STATE, np.uint64)
    np.bitwise_or.at(bitmaps, cells, bit_masks)

    arrays = {
        "bitmaps": pa.array(bitmaps),
        "first_arcs": pa.array(
            ragged.lengths_to_offsets(np.bitwise_count(bitmaps)), pa.int32()
        ),
        "targets": pa.array([target for _, _, target in arcs], pa.int32()),
        "outputs": pa.array([ids for _, ids, _ in arcs], pa.list_(pa.uint32())),
    }
    batch = pa.record_batch(
        {name: ragged.build_list_array([0, len(a)], a) for name, a in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled transducer, read zero-copy from a memory-mapped file or a buffer."""

    def __init__(self, source: pa.NativeFile | bytes):
        batch = pa.ipc.open_file(source).get_batch(0)
        self._bitmaps = batch["bitmaps"].values.to_numpy()
        self._first_arcs = batch["first_arcs"].values.to_numpy()
        self._targets = batch["targets"].values.to_numpy()
        self._outputs = batch["outputs"].values
        self.state_count = len(self._bitmaps) // _CELLS_PER_STATE

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids, using a vectorised traversal."""
        offsets, data = ragged.get_binary_buffers(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        path = np.full(len(labels), -1, np.int32)

        positions = offsets[:-1]
        states = np.full(len(words), self.state_count - 1)
        while positions.size:
            cells, bit_masks = _bitmap_positions(states, labels[positions])
            bitmaps = self._bitmaps[cells]
            arcs = self._first_arcs[cells] + np.bitwise_count(bitmaps & (bit_masks - 1))
            has_arc = bitmaps & bit_masks != 0
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            path[positions] = arcs
            is_active = labels[positions] != _END_OF_WORD
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        is_known = path[offsets[1:] - 1] >= 0
        path_lengths = np.diff(offsets)
        outputs = self._outputs.take(path[np.repeat(is_known, path_lengths)])
        return is_known, ragged.concat_list_groups(
            ragged.lengths_to_offsets(path_lengths[is_known]), outputs
        )


@lru_cache(maxsize=2)
def distributed_lexicon(name: str) -> Lexicon:
    """Memory-map a lexicon file distributed through ``SparkFiles``."""
    return Lexicon(pa.memory_map(SparkFiles.get(name)))


def _bitmap_positions(
    states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return states * _CELLS_PER_STATE + (labels >> 6), np.uint64(1) << (
        labels & 63
    ).astype(np.uint64)
