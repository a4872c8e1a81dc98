"""Linear-time greedy WordPiece token counting, without materializing the tokens.

Greedy matching takes the longest piece that starts a word, then the longest that continues it, and so on. A trie with
failure links does this without backtracking (Song et al., "Fast WordPiece Tokenization", 2021). Each node stores where
matching resumes when the next character has no edge, and how many tokens are emitted by following that link.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from foldcraft.llm.batches import lengths_to_offsets, with_arrow_columns
from foldcraft.llm.columns import sanitize_text
from foldcraft.llm.text import split_words

# Trie roots for word-initial and continuation pieces, and the dead state for words that cannot be tokenized.
_START, _CONTINUE, _DEAD_END = 0, 1, -1
_WORD_START_MARK = "▁"


@dataclass(frozen=True)
class LongestMatchAutomaton:
    """A trie that stores each node's edges by character, its failure link, and the number of tokens that link emits."""

    edges: list[dict[str, int]]
    failures: list[int]
    pops: list[int]

    @classmethod
    def of(
        cls, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> LongestMatchAutomaton:
        """Build the automaton from word-initial and continuation pieces."""
        edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_START, initial_pieces),
            (_CONTINUE, continuation_pieces),
        ):
            for piece in pieces:
                node = root
                for character in piece:
                    node = edges[node].setdefault(character, len(edges))
                    if node == len(edges):
                        edges.append({})
                terminal_nodes.add(node)

        failures = [_DEAD_END] * len(edges)
        pops = [0] * len(edges)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failures[node], pops[node] = _CONTINUE, 1
                    continue
                fallback, n_pops = failures[parent], pops[parent]
                while fallback != _DEAD_END and character not in edges[fallback]:
                    fallback, n_pops = failures[fallback], n_pops + pops[fallback]
                if fallback != _DEAD_END:
                    failures[node], pops[node] = edges[fallback][character], n_pops
        return cls(edges, failures, pops)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self.edges
        failures = self.failures
        pops = self.pops
        node, n_pieces = _START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces += pops[node]
                if (node := failures[node]) == _DEAD_END:
                    return 0
            node = edges[node][character]
        while node != _CONTINUE:
            n_pieces += pops[node]
            if (node := failures[node]) == _DEAD_END:
                return 0
        return n_pieces


def load_word_pieces(path: str | Path) -> LongestMatchAutomaton:
    """Load a vocabulary file and build its automaton.

    Supports text files with one piece per line and WordPiece ``.json`` files, where ``##`` marks continuation pieces,
    as well as SentencePiece ``.model`` files, which mark word-initial pieces instead. For SentencePiece, an unmarked
    single character may also start a word.
    """
    path = Path(path)
    if path.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        continuation_pieces = [
            piece for piece in pieces if not piece.startswith(_WORD_START_MARK)
        ]
        initial_pieces = [
            piece[1:] for piece in pieces if piece.startswith(_WORD_START_MARK)
        ]
        return LongestMatchAutomaton.of(
            initial_pieces
            + [piece for piece in continuation_pieces if len(piece) == 1],
            continuation_pieces,
        )
    content, prefix = path.read_text(encoding="utf-8"), "##"
    if path.suffix == ".json":
        model = json.loads(content)["model"]
        if model["type"] != "WordPiece":
            raise ValueError(f"{path} is not a WordPiece vocabulary.")
        pieces, prefix = list(model["vocab"]), model["continuing_subword_prefix"]
    else:
        pieces = content.split("\n")
    return LongestMatchAutomaton.of(
        pieces,
        [piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)],
    )


def with_token_counts(
    docs: DataFrame, automaton: LongestMatchAutomaton, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``. All are 0 for null or empty text.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. Duplicate rows get identical counts, and empty input gives empty output. Existing columns with the same names
    are replaced.
    """

    def count_batch_tokens(texts: pa.Array) -> list:
        distinct_words, word_indices, offsets = split_words(texts)
        piece_counts = np.fromiter(
            map(automaton.count, distinct_words.to_numpy(zero_copy_only=False)),
            np.int64,
        )[word_indices]
        n_known, n_unknown = (
            np.diff(lengths_to_offsets(values)[offsets])
            for values in (piece_counts, piece_counts == 0)
        )
        return [np.diff(offsets), n_known + n_unknown, n_unknown]

    return with_arrow_columns(
        docs,
        sanitize_text(text),
        count_batch_tokens,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
    )
