"""Metrics for a batch of texts, each computed lazily when a quality rule first uses it."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tendertrace.llm.arrays import (
    to_list_array,
    factorize,
    parent_indices,
    list_lengths,
    list_sums,
)
from tendertrace.llm.words import (
    NON_WHITESPACE,
    tokenize_bytes,
    byte_class_mask,
    character_class_mask,
    to_utf8_buffers,
)

WINDOW_WORDS = 3


class Profile:
    """Per-text metrics. Words are split on ASCII whitespace, and lengths are measured in code points."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def only(self, mask: np.ndarray) -> "Profile":
        """Return a profile of the texts selected by ``mask``, preserving cached metrics."""
        subset = Profile(self.texts)
        for name, values in vars(self).items():
            vars(subset)[name] = (
                values.filter(mask) if isinstance(values, pa.Array) else values[mask]
            )
        return subset

    @cached_property
    def words(self) -> pa.Array:
        return tokenize_bytes(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return list_lengths(self.words)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._count_bytes(rb"[^\x20\x09-\x0D\x80-\xBF]")

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count_bytes(rb"[#*$%&|<>]")

    @cached_property
    def n_exclamations(self) -> np.ndarray:
        return self._count_bytes(rb"!")

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self._count_characters(r"[\p{L}\p{M}]")

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count_characters(r"\p{Lu}")

    @cached_property
    def lines(self) -> pa.Array:
        """The non-blank lines of each text."""
        lines = tokenize_bytes(self.texts, rb"[^\n]")
        is_nonblank = pc.match_substring_regex(
            lines.values, NON_WHITESPACE.decode()
        ).to_numpy(zero_copy_only=False)
        return to_list_array(
            lines.values.filter(is_nonblank),
            list_sums(is_nonblank, list_lengths(lines)),
        )

    @cached_property
    def n_lines(self) -> np.ndarray:
        return list_lengths(self.lines)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line in the same text."""
        line_ids, unique_lines = factorize(self.lines.flatten())
        text_line_keys = np.unique(
            parent_indices(self.lines) * len(unique_lines) + line_ids
        )
        return self.n_lines - np.bincount(
            text_line_keys // len(unique_lines), minlength=len(self.texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by a trigram that occurs more than once in the same text."""
        word_ids, vocabulary = factorize(self.words.flatten())
        text_indices = parent_indices(self.words)
        starts = np.flatnonzero(
            text_indices[: 1 - WINDOW_WORDS] == text_indices[WINDOW_WORDS - 1 :]
        )
        prefix_ids = text_indices[starts]
        # Extend each n-gram one word at a time, pruning it as soon as its prefix is unique.
        for offset in range(WINDOW_WORDS):
            prefix_ids, _ = factorize(
                prefix_ids * len(vocabulary) + word_ids[starts + offset]
            )
            is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
            starts = starts[is_repeated]
            prefix_ids = prefix_ids[is_repeated]
        is_covered = np.zeros(len(text_indices), bool)
        is_covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
        return list_sums(is_covered, self.n_words)

    def _count_bytes(self, byte_class: bytes) -> np.ndarray:
        data, offsets = to_utf8_buffers(self.texts)
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_class_mask(byte_class, data)), offsets)
        )

    def _count_characters(self, character_class: str) -> np.ndarray:
        return list_sums(
            character_class_mask(character_class, to_utf8_buffers(self.texts)[0]),
            pc.utf8_length(self.texts).to_numpy(),
        )
