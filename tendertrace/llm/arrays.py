"""Helpers for ragged arrays, stored as flat values and list start offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.LargeListArray:
    """Split flat values into lists of the given lengths."""
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values)


def list_lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(list_array.offsets.to_numpy())


def parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(list_array)), list_lengths(list_array))


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning zero-based codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_indices(vocabulary: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()
