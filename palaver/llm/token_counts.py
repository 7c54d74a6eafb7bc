"""Word-piece token counts by a linear longest-match automaton."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from palaver.llm.common import read_documents

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the pieces of greedy longest-match-first segmentation without building them.

    ``tokens`` are byte strings and include every single byte. A word is matched with a
    leading space, so tokens with one only start words. The trie node for a string that
    can't go on links to the node of what is left after its longest tokens are taken off,
    and stores how many these are. Each byte is read once.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.step: dict[int, int] = {}  # (node, byte) -> node
        order: list[tuple[int, int, int]] = []  # node, its parent, the byte between
        ends = set()
        for token in sorted(tokens, key=len):
            node = 0
            for byte in token:
                after = self.step.get(node << 8 | byte)
                if after is None:
                    after = self.step[node << 8 | byte] = len(order) + 1
                    order.append((after, node, byte))
                node = after
            ends.add(node)
        if not all(self.step.get(byte) in ends for byte in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.link, self.taken = [0] * (len(order) + 1), [0] * (len(order) + 1)
        self.rest = [0] * (len(order) + 1)  # pieces of the node's string when the word ends there
        depth = [0] * (len(order) + 1)
        for node, parent, _ in order:
            depth[node] = depth[parent] + 1
        for node, parent, byte in sorted(order, key=lambda o: depth[o[0]]):
            if node in ends:
                self.taken[node] = 1
            else:
                at, taken = self.link[parent], self.taken[parent]
                while (after := self.step.get(at << 8 | byte)) is None:
                    taken += self.taken[at]
                    at = self.link[at]
                self.link[node], self.taken[node] = after, taken
            self.rest[node] = self.taken[node] + self.rest[self.link[node]]
        self.known: dict[bytes, int] = {}

    def word(self, word: bytes) -> int:
        step, link, taken = self.step, self.link, self.taken
        node, count = step[32], 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                count += taken[node]
                node = link[node]
            node = after
        return count + self.rest[node]

    def text(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a whole text."""
        words, known, total = (text or "").encode().split(), self.known, 0
        if len(known) > REMEMBERED:
            known.clear()
        for word in words:
            count = known.get(word)
            if count is None:
                count = self.word(word)
                if len(word) < 64:
                    known[word] = count
            total += count
        return len(words), total


@lru_cache(maxsize=2)
def piece_counter(vocabulary: bytes) -> PieceCounter:
    """The automaton of a vocabulary file (one base64 token and its rank per line), once per worker."""
    return PieceCounter([base64.b64decode(line.split()[0]) for line in vocabulary.splitlines() if line.strip()])


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Word-piece counts of whole texts: doc_id, n_words, n_tokens.

    ``vocabulary`` is a local path on the calling machine; the file itself (under 1 MB) is
    sent with the tasks. No text has no tokens.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(content)
        for batch in batches:
            found = [counter.text(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [w for w, _ in found], "n_tokens": [n for _, n in found]})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
