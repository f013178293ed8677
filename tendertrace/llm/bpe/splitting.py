"""Normalise and pre-tokenize texts into words for a BPE tokenizer with an end-of-word suffix."""

import json
import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tendertrace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_lengths,
    list_sums,
)
from tendertrace.llm.words import (
    code_points,
    extract_tokens,
    expand_to_bytes,
    is_character_start,
    to_utf8_buffers,
)

# The tokenizer pipeline steps that this module reimplements.
CONTRACTION_SUFFIXES = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTION_SUFFIXES) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

UNSEEN, SPACE, LETTER, DIGIT, SIGN = range(5)
HANGUL_JAMO = range(0x1100, 0x1200)


def is_supported(config: dict) -> bool:
    """Return whether a tokenizer config normalises and splits text the same way as `PreTokenizer`."""
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )


class PreTokenizer:
    """Splits batches of text into words using lookup tables.

    Unicode versions differ between libraries, so the tables are populated lazily by running the
    tokenizer's own normaliser and pattern on each character the first time it is seen.
    """

    def __init__(self, config: dict):
        steps = {
            name: config[name] for name in ("version", "normalizer", "pre_tokenizer")
        }
        tokenizer = Tokenizer.from_str(
            json.dumps(steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = tokenizer.normalizer.normalize_str
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._kind = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        self._normal_form = np.zeros(sys.maxunicode + 1, "<u4")
        self._needs_context = np.zeros(sys.maxunicode + 1, bool)

    def words(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into words. Added tokens, such as end-of-text, are kept verbatim as single words."""
        split_texts = [self._added.split(text) for text in texts.to_pylist()]
        is_added = np.array(
            [i % 2 for parts in split_texts for i in range(len(parts))], bool
        )
        parts = pa.array(
            [part for parts in split_texts for part in parts], pa.large_string()
        )
        words = self._split(
            pc.if_else(is_added, parts, self._normalized(parts)), is_added
        )
        return to_list_array(
            words.values,
            list_sums(
                list_lengths(words),
                np.array([len(parts) for parts in split_texts], np.int64),
            ),
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        codepoints = self._learned(to_utf8_buffers(texts)[0])
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        concatenated = self._normal_form.take(codepoints).tobytes().decode("utf-32-le")
        results = [concatenated[start:end] for start, end in zip(offsets, offsets[1:])]
        for row in np.unique(
            np.searchsorted(
                offsets, np.flatnonzero(self._needs_context.take(codepoints)), "right"
            )
            - 1
        ):
            results[row] = self._normalize(texts[row].as_py())
        return pa.array(results, texts.type)

    def _split(self, texts: pa.Array, is_added: np.ndarray) -> pa.LargeListArray:
        data, offsets = to_utf8_buffers(texts)
        char_classes = expand_to_bytes(data, self._kind.take(self._learned(data)))
        is_start = np.append((char_classes == DIGIT) & is_character_start(data), True)
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_start[offsets] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        remaining_bytes = (
            offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
        )
        for suffix in CONTRACTION_SUFFIXES:
            matches = apostrophes[remaining_bytes >= len(suffix)]
            for i, byte in enumerate(suffix.encode()):
                matches = matches[data[matches + i] == byte]
            is_start[matches + 1] = False
            is_start[matches + len(suffix)] = True

        in_word = char_classes != SPACE
        for start, end in zip(offsets[:-1][is_added], offsets[1:][is_added]):
            in_word[start:end], is_start[start + 1 : end] = True, False
        return extract_tokens(data, offsets, in_word, in_word & is_start[:-1])

    def _learned(self, data: np.ndarray) -> np.ndarray:
        """Decode UTF-8 into code points, adding any unseen characters to the lookup tables."""
        codepoints = code_points(data)
        for codepoint in np.unique(
            codepoints[self._kind.take(codepoints) == UNSEEN]
        ).tolist():
            character = chr(codepoint)
            normalized = self._normalize(character)
            may_combine = (
                unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
                or codepoint in HANGUL_JAMO
            )
            self._needs_context[codepoint] = may_combine or len(normalized) != 1
            self._normal_form[codepoint] = ord(normalized[0])
            self._kind[codepoint] = self._kind_of(character)
        return codepoints

    def _kind_of(self, character: str) -> int:
        if not self._pieces(character):
            return SPACE
        if len(self._pieces(f"a{character}")) == 1:
            return LETTER
        return SIGN if len(self._pieces(f"!{character}")) == 1 else DIGIT
