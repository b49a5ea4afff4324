"""Count greedy WordPiece tokens in linear time without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), storing a count in place of each list of
failure pops.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.llm.chunks import (
    OTHER,
    SPACE,
    CodePointBuffer,
    build_character_classes,
    map_texts,
    segment_sums,
)
from wearwatch.llm.corpus import select_texts
from wearwatch.session import broadcast_with_code

_INITIAL, _CONTINUING = 0, 1
_CHUNK_BYTES = 4 * 2**20


class WordPieceCounter:
    """A trie of word-initial and continuation tokens, with failure links.

    When the next character has no edge, greedy matching would emit tokens from the start of the consumed input. Each
    node stores that token count and a failure link to the node for the remaining suffix, which avoids backtracking.
    """

    def __init__(self, initial: Iterable[str], continuing: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_INITIAL, token) for token in initial}
        terminal_nodes |= {self._insert(_CONTINUING, token) for token in continuing}
        self._links: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_INITIAL, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = _CONTINUING, 1
                    continue
                fallback = self._links[parent]
                pop_count = self._popped[parent]
                while fallback is not None and character not in self._edges[fallback]:
                    fallback, pop_count = (
                        self._links[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback is not None:
                    self._links[node], self._popped[node] = (
                        self._edges[fallback][character],
                        pop_count,
                    )

    def _insert(self, node: int, token: str) -> int:
        for character in token:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def count(self, word: str) -> int:
        """Return the word's longest-match-first token count, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        node, total = _INITIAL, 0
        for character in word:
            while character not in edges[node]:
                node, total = failure_links[node], total + pop_counts[node]
                if node is None:
                    return 0
            node = edges[node][character]
        while node != _CONTINUING:
            node, total = failure_links[node], total + pop_counts[node]
            if node is None:
                return 0
        return total


def _count_chunk(
    chunk: pa.Array, counter: WordPieceCounter, class_lookup: np.ndarray
) -> dict:
    """Split a chunk of texts into words and whitespace, and run the automaton once per distinct word."""
    characters = CodePointBuffer(chunk)
    char_classes = class_lookup[characters.points]
    is_space = char_classes == SPACE
    is_start = char_classes == OTHER
    is_start[1:] |= is_start[:-1] | (is_space[1:] != is_space[:-1])
    pretokens, offsets = characters.cut(is_start)
    pretokens = pretokens.dictionary_encode()
    distinct = pretokens.dictionary.cast(pa.large_string())
    indices = pretokens.indices.to_numpy()
    distinct_buffer = CodePointBuffer(distinct)
    is_word = (
        class_lookup[distinct_buffer.points[distinct_buffer.offsets[:-1]]] != SPACE
    )
    counts = np.fromiter(
        map(counter.count, distinct.to_numpy(zero_copy_only=False)),
        np.int64,
        len(distinct),
    )
    return {
        "n_words": segment_sums(is_word[indices], offsets),
        "n_tokens": segment_sums((is_word * np.maximum(counts, 1))[indices], offsets),
        "n_unknown": segment_sums((is_word & (counts == 0))[indices], offsets),
    }


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each document, without a shuffle.

    A word is a run of letters, digits and combining marks, or any other single non-whitespace character. Case is
    preserved and word length is unlimited. A word that cannot be tokenized with the vocabulary counts as one unknown
    token. All three counts are zero for null or empty text.
    """
    broadcast = broadcast_with_code(
        docs.sparkSession, (counter, build_character_classes())
    )
    schema = "n_words long, n_tokens long, n_unknown long"
    return map_texts(
        select_texts(docs),
        lambda chunk: _count_chunk(chunk, *broadcast.value),
        schema,
        _CHUNK_BYTES,
    )
