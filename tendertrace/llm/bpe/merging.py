"""Exact byte-pair merging: each step merges a word's lowest-ranked adjacent pair, leftmost first on ties."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from tendertrace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lookup_indices,
    ranges,
)
from tendertrace.llm.words import to_utf8_buffers

# Merging is vectorised across words, one merge per step. Longer words would stall the batch, so they use a heap.
SHORT_WORD_LENGTH = 64


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next unused one from U+0100."""
    unused_codepoints = iter(range(256, 512))
    return [
        chr(
            value
            if chr(value).isprintable() and value != ord(" ")
            else next(unused_codepoints)
        )
        for value in range(256)
    ]


class BpeMerger:
    """Applies the merge rules of a tokenizer file. Added tokens are never split."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._added = pa.array(
            [token["content"] for token in added_tokens], pa.large_string()
        )
        self._added_ids = np.array([token["id"] for token in added_tokens], np.int64)
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._n_ids = max(vocab.values()) + 1
        self._inner = np.array([vocab[character] for character in byte_alphabet()])
        self._last = np.array(
            [
                vocab[character + model["end_of_word_suffix"]]
                for character in byte_alphabet()
            ]
        )
        self._pairs = pd.Index(
            [vocab[left] * self._n_ids + vocab[right] for left, right in merges],
            dtype=np.int64,
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._no_rank = len(merges)

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = to_utf8_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        added_idx = lookup_indices(self._added, words)
        symbols[starts[added_idx >= 0]], lengths[added_idx >= 0] = (
            self._added_ids[added_idx[added_idx >= 0]],
            1,
        )
        is_short = lengths <= SHORT_WORD_LENGTH
        lengths[is_short] = self._merge_together(
            symbols, starts[is_short], lengths[is_short]
        )
        for word_idx in np.flatnonzero(~is_short):
            lengths[word_idx] = self._merge_by_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]]
            )
        return to_list_array(symbols[ranges(starts, lengths)].astype(np.int32), lengths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._n_ids + right)
        return np.where(ranks < 0, self._no_rank, ranks)

    def _merge_together(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge a batch in place, writing each word's tokens at its start, and return the token counts."""
        current = symbols[ranges(starts, lengths)]
        ranks = self._ranks(current, np.roll(current, -1))
        active_words = np.arange(len(starts))
        while len(active_words):
            offsets = lengths_to_offsets(lengths[active_words])
            ranks[offsets[1:] - 1] = self._no_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            done = best_pairs >> 32 == self._no_rank
            done_positions = ranges(offsets[:-1][done], lengths[active_words[done]])
            symbols[ranges(starts[active_words[done]], lengths[active_words[done]])] = (
                current[done_positions]
            )

            active_words = active_words[~done]
            merge_pos = best_pairs[~done] & 0xFFFFFFFF
            lengths[active_words] -= 1
            current[merge_pos] = self._merged[ranks[merge_pos]]
            ranks[merge_pos - 1] = self._ranks(
                current[merge_pos - 1], current[merge_pos]
            )
            ranks[merge_pos] = self._ranks(
                current[merge_pos], current.take(merge_pos + 2, mode="clip")
            )
            keep_mask = np.ones(len(current), bool)
            keep_mask[done_positions] = keep_mask[merge_pos + 1] = False
            current = current[keep_mask]
            ranks = ranks[keep_mask]
        return lengths

    def _merge_by_heap(self, word: np.ndarray) -> int:
        """Merge one word in place, writing its tokens at its start, and return the token count."""
        symbols, end = word.tolist(), len(word)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def rank_at(pos: int) -> int:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return self._no_rank
            pair = symbols[pos] * self._n_ids + symbols[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else self._no_rank

        heap = sorted(zip(self._ranks(word[:-1], word[1:]).tolist(), range(end)))
        while heap and heap[0][0] != self._no_rank:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = int(self._merged[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        tokens = [symbol for symbol in symbols if symbol is not None]
        word[: len(tokens)] = tokens
        return len(tokens)
