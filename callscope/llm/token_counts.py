"""Token counts: how many tokens greedy longest-match tokenisation gives a text.

Each word takes the longest vocabulary entry it starts with, then the longest
that the rest starts with, and so on. An automaton counts these tokens in one
pass over the word's bytes: the vocabulary's trie gets failure links, and each
link knows how many tokens are complete when it is taken. Pieces themselves
are never built, and a word of any length takes linear time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.packing import HIDDEN_BYTES

#: Words whose counts a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000


def vocabulary(tokenizer_json: str) -> list[bytes]:
    """The entries of a byte-level tokenizer definition, as the bytes they stand for."""
    visible = {chr(shown): b for b, shown in HIDDEN_BYTES.items()}
    visible |= {chr(b): b for b in range(256) if b not in HIDDEN_BYTES}
    model = json.loads(tokenizer_json)["model"]["vocab"]
    return [bytes(map(visible.__getitem__, entry)) for entry in model if all(c in visible for c in entry)]


class TokenCounter(dict):
    """Greedy longest-match token counts of words, remembered word by word.

    A word starts with the space before it, as in byte-level vocabularies. A
    byte that no entry starts with counts as one token.
    """

    def __init__(self, entries: list[bytes]):
        super().__init__()
        # Nodes are numbers; the edge from node n by byte b is edges[256 * n + b].
        self.edges: dict[int, int] = {}
        complete = [False]
        for entry in {*entries, *(bytes([b]) for b in range(256))}:
            node = 0
            for b in entry:
                node = self.edges.setdefault(256 * node + b, len(complete))
                if node == len(complete):
                    complete.append(False)
            complete[node] = True
        # When a word leaves the trie at a node: where matching goes on, and the tokens completed.
        self.link, self.popped = [0] * len(complete), [0] * len(complete)
        children: list[list[tuple[int, int]]] = [[] for _ in complete]
        for edge, child in self.edges.items():
            children[edge // 256].append((edge % 256, child))
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for b, child in children[node]:
                queue.append(child)
                if complete[child]:
                    self.popped[child] = 1
                    continue
                at, tokens = self.link[node], self.popped[node]
                while 256 * at + b not in self.edges:
                    at, tokens = self.link[at], tokens + self.popped[at]
                self.link[child], self.popped[child] = self.edges[256 * at + b], tokens

    def count(self, data: bytes) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        node = tokens = 0
        for b in data:
            while (after := edges.get(256 * node + b)) is None:
                tokens += popped[node]
                node = link[node]
            node = after
        while node:
            tokens += popped[node]
            node = link[node]
        return tokens

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self.count(b" " + word.encode())
        return found


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Words and greedy tokens of every text: ``doc_id, n_words, n_tokens``.

    Words are parted by white space. Null and empty texts have none of either.
    Repeated rows are counted each for itself.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary(definition.value))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text_column).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")
