"""A byte-level BPE vocabulary that encodes and decodes batches of text on executors.

Each word is stored as a contiguous array of subword ids and an array of merge ranks for adjacent pairs. Each step scans
for the lowest rank, merges that pair and recomputes the two neighbouring ranks, until no merge applies. Steps are
vectorized: all distinct words with the same number of subwords are processed together as the rows of a matrix.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from foldcraft.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)
from foldcraft.llm.text import SPACE, byte_classes, character_classes

# Scanning is quadratic in word length, so longer words track their merge ranks in a heap instead.
SHORT_WORD_BYTES = 128

# Contraction suffixes. Each forms a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class BytePairVocabulary:
    """Token bytes indexed by id and merges indexed by rank. A pair's key is ``left_id * len(tokens) + right_id``."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> BytePairVocabulary:
        """Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file, ignoring truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config, path)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in special_ids.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        vocab_size = max(id_to_bytes) + 1
        return cls(
            tokens=pa.array(
                [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size)],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pairs=pd.Index(
                [vocab[left] * vocab_size + vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            classes=character_classes(),
        )

    def whole_words(self) -> list[str]:
        """Return the single-token words, lowercased. Frequent words come first because they were merged first."""
        candidates = (
            token[1:] for token in self.tokens.to_pylist() if token.startswith(b" ")
        )
        return list(
            dict.fromkeys(
                word.decode().lower() for word in candidates if word.isalpha()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as flat token ids and row offsets. Special tokens in the text map to their own ids."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = counts[codes]
        return (
            ids[ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        is_unknown = (ids < 0) | (ids >= len(self.tokens))
        data, token_offsets = flatten_bytes(
            self.tokens.take(pa.array(ids, mask=is_unknown))
        )
        texts = to_binary_array(data, token_offsets[offsets])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _word_boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize the bytes, returning each word's start offset and the last word's end offset.

        A word is a contraction, a special token, or a run of one character class. The last whitespace character before
        a word is split from its run, and becomes the word's prefix if it is an ASCII space.
        """
        char_classes = byte_classes(data, self.classes)
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + step]]
                matches = matches[data[matches + step] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_boundary[
            ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self.special_ids:
            pattern = re.compile(
                b"|".join(
                    map(re.escape, sorted(self.special_ids, key=len, reverse=True))
                )
            )
            for start, end in pairwise(offsets.tolist()):
                spans += [
                    match.span() for match in pattern.finditer(data.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words as (ids, starts, counts). Merged ids overwrite each word's byte ids in place."""
        data, offsets = flatten_bytes(words)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        for token, token_id in self.special_ids.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                ids[starts[word_idx]], counts[word_idx] = token_id, 1
        long_words = np.flatnonzero(counts > SHORT_WORD_BYTES)
        for finished, subwords in self._merge_by_scanning(ids, starts, counts.copy()):
            (
                ids[starts[finished, None] + np.arange(subwords.shape[1])],
                counts[finished],
            ) = (subwords, subwords.shape[1])
        for word_idx in long_words:
            subwords = self._merge_by_heap(
                ids[starts[word_idx] : starts[word_idx] + counts[word_idx]]
            )
            (
                ids[starts[word_idx] : starts[word_idx] + len(subwords)],
                counts[word_idx],
            ) = subwords, len(subwords)
        return ids, starts, counts

    def _merge_by_scanning(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, subword ids) for fully merged short words. Each step narrows the matrix by one column."""
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
        words = np.empty(0, int)
        subwords = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            new_subwords = ids[starts[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            subwords = np.concatenate([subwords, new_subwords])
            ranks = np.concatenate(
                [ranks, self._ranks(new_subwords[:, :-1], new_subwords[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield words[~can_merge], subwords[~can_merge]

            words = words[can_merge]
            merge_pos = merge_pos[can_merge]
            subwords = _delete_per_row(subwords[can_merge], merge_pos)
            ranks = _delete_per_row(ranks[can_merge], merge_pos)
            subwords[np.arange(len(words)), merge_pos] = self.merged_ids[
                min_ranks[can_merge]
            ]
            for adjacent_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
                cols = adjacent_pos[rows]
                ranks[rows, cols] = self._ranks(
                    subwords[rows, cols], subwords[rows, cols + 1]
                )
        yield words, subwords

    def _merge_by_heap(self, ids: np.ndarray) -> list[int]:
        subwords = ids.tolist()
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, len(subwords)))
        next_pos = list(range(1, len(subwords) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            subwords[pos], subwords[removed_pos] = int(self.merged_ids[rank]), None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(subwords):
                    pair_key = (
                        subwords[left] * len(self.tokens) + subwords[next_pos[left]]
                    )
                    ranks[left] = (
                        self.pairs.get_loc(pair_key)
                        if pair_key in self.pairs
                        else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [subword for subword in subwords if subword is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs get -1, which wraps to ``_NO_MERGE`` when cast to uint32."""
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        return (
            self.pairs.get_indexer(pair_keys.ravel())
            .astype(np.uint32)
            .reshape(pair_keys.shape)
        )


def _delete_per_row(matrix: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
    """Delete the element at the given index from each row, shifting later elements left."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < col_indices[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 characters map to themselves; other bytes start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict, path: str | Path) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
