"""Count word-piece tokens of texts without building the pieces.

Each word is cut greedily into the longest known pieces, as word-piece tokenizers do. A
trie over the vocabulary with failure links reads every character once: where no child
matches, the failure link drops the longest piece matched so far, and a number stored with
the link says how many pieces that were.

A word that can't be cut counts as one unknown token. Null and empty texts have 0 tokens.
"""

from __future__ import annotations

import functools
from collections import deque

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.common import Memo

CONTINUES = "##"  # prefix of pieces that don't begin a word
WORD, REST = 0, 1  # trie roots: pieces that begin a word, pieces that continue one
NONE = -1


class LongestMatch:
    """Linear-time greedy longest match over a vocabulary, one piece a line."""

    def __init__(self, vocabulary: str):
        self.children: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        for piece in filter(None, vocabulary.split("\n")):
            node, rest = (REST, piece[len(CONTINUES):]) if piece.startswith(CONTINUES) and piece != CONTINUES else (WORD, piece)
            for char in rest:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][char]
            whole[node] = node > REST
        self.link, self.popped = [NONE] * len(whole), [0] * len(whole)
        queue = deque([WORD, REST])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if whole[node]:
                    self.link[node], self.popped[node] = REST, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at != NONE and char not in self.children[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at != NONE:
                    self.link[node], self.popped[node] = self.children[at][char], popped

    def count(self, word: str) -> int:
        """Number of pieces of one word, 1 if it is unknown."""
        node, n = WORD, 0
        for char in word:
            while char not in self.children[node]:
                if self.link[node] == NONE:
                    return 1
                n += self.popped[node]
                node = self.link[node]
            node = self.children[node][char]
        while node != REST:
            if self.link[node] == NONE:
                return 1
            n += self.popped[node]
            node = self.link[node]
        return n


@functools.lru_cache(maxsize=2)
def _word_counts(vocabulary: str) -> Memo:
    automaton = LongestMatch(vocabulary)
    return Memo(lambda word: automaton.count(word.decode()))


def piece_vocabulary(model_path: str) -> str:
    """Word pieces of a SentencePiece model file: those after a word start begin words, others continue them."""
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (library.is_control, library.is_unknown, library.is_unused, library.is_byte)
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size()) if not any(test(i) for test in special)]
    words = [p[1:] if p.startswith("▁") else CONTINUES + p for p in pieces]
    return "\n".join(w for w in words if w and "▁" not in w)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Number of word-piece tokens of each text. ``vocabulary`` has one piece a line, ``##`` before continuing ones."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = _word_counts(vocabulary)
        return pa.array([sum(map(counts.__getitem__, x.as_py().split())) if x.is_valid else 0 for x in texts], pa.int64())

    return count(text.cast("binary"))  # bytes split at exactly the six blanks that end a word
