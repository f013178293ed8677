"""Vectorized tokenization of text batches without creating a Python object per token."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tendertrace.llm.arrays import to_list_array, lengths_to_offsets, ranges

NON_WHITESPACE = rb"[^\x20\x09-\x0D]"


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    if not len(binary) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of `to_utf8_buffers`."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def expand_to_bytes(data: np.ndarray, char_values: np.ndarray) -> np.ndarray:
    """Repeat each character's value once for each of its UTF-8 bytes."""
    return char_values.take(np.cumsum(is_character_start(data)) - 1)


def byte_class_mask(byte_class: bytes, data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that match the regex class ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(_byte_table(byte_class)), bool)


def character_class_mask(character_class: str, data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 characters that match the Unicode regex class ``character_class``."""
    return _character_table(character_class).take(code_points(data))


def tokenize_bytes(
    texts: pa.Array, byte_class: bytes = NON_WHITESPACE
) -> pa.LargeListArray:
    """Tokenize each text into maximal runs of ``byte_class``, which must match all non-ASCII bytes or none."""
    data, offsets = to_utf8_buffers(texts)
    return _extract_runs(data, offsets, byte_class_mask(byte_class, data))


def tokenize_lowercase(texts: pa.Array, character_class: str) -> pa.LargeListArray:
    """Lowercase each text and tokenize it into maximal runs of a Unicode character class."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    return _extract_runs(
        data,
        offsets,
        expand_to_bytes(data, character_class_mask(character_class, data)),
    )


def extract_tokens(
    data: np.ndarray,
    offsets: np.ndarray,
    token_mask: np.ndarray,
    start_mask: np.ndarray,
) -> pa.LargeListArray:
    """Return each text's tokens, given masks of the bytes that belong to a token and those that start one."""
    token_bytes = data[token_mask]
    tokens = from_utf8_buffers(
        token_bytes, np.append(np.flatnonzero(start_mask[token_mask]), len(token_bytes))
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(np.flatnonzero(start_mask), offsets), tokens
    )


def character_ngrams(words: pa.Array, n: int) -> pa.LargeListArray:
    """Return the character n-grams of each word, after padding the word with a space on both sides."""
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(empty, words, empty, space)
    )
    char_offsets = np.append(np.flatnonzero(is_character_start(data)), len(data))
    bounds = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(bounds) - n + 1, 0)
    starts = ranges(bounds[:-1], ngram_counts)
    lengths = char_offsets[starts + n] - char_offsets[starts]
    return to_list_array(
        from_utf8_buffers(
            data[ranges(char_offsets[starts], lengths)], lengths_to_offsets(lengths)
        ),
        ngram_counts,
    )


def _extract_runs(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> pa.LargeListArray:
    after_boundary = np.append(True, ~token_mask)
    after_boundary[offsets] = True
    return extract_tokens(data, offsets, token_mask, token_mask & after_boundary[:-1])


@cache
def _byte_table(byte_class: bytes) -> bytes:
    return bytes(
        bool(regex.fullmatch(byte_class, bytes([value]))) for value in range(256)
    )


@cache
def _character_table(character_class: str) -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), bool)
    for run in regex.finditer(f"{character_class}+", all_chars):
        table[run.start() : run.end()] = True
    return table
