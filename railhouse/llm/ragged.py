"""Helpers for working with Arrow list and binary arrays as flat NumPy values and offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def singletons(values: pa.Array) -> pa.ListArray:
    return build_list_array(np.arange(len(values) + 1), values)


def build_lists_without_nulls(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list array from offsets and values, dropping null values."""
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return build_list_array(offsets, values.drop_null())


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of non-null binary or string values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_from(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of numeric ``values``, split at ``offsets``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_list_groups(offsets: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the lists within each group defined by ``offsets``."""
    return build_list_array(get_list_offsets(lists)[offsets], lists.flatten())


def flat_map(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Map each element to a list with ``func`` and flatten the results within each row.

    Elements are dictionary-encoded so each distinct value is processed once, which saves most of
    the work for words in natural-language text.
    """
    encoded = lists.flatten().dictionary_encode()
    return concat_list_groups(
        get_list_offsets(lists), func(encoded.dictionary).take(encoded.indices)
    )


def apply_by_mask(
    values: pa.Array, mask: np.ndarray, if_true: Callable, if_false: Callable
) -> pa.Array:
    """Apply ``if_true`` where the mask is set and ``if_false`` elsewhere, preserving order."""
    results = pa.concat_arrays(
        [if_true(values.filter(mask)), if_false(values.filter(~mask))]
    )
    indices = (
        np.where(mask, np.cumsum(mask), np.count_nonzero(mask) + np.cumsum(~mask)) - 1
    )
    return results.take(indices)


def regex_match_mask(values: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for an RE2 pattern."""
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)
