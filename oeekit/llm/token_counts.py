"""Token counts that follow edits, by a segment tree of counts for each document.

A tree's leaves are runs of words; its nodes hold the characters and tokens below them. An
edit walks down to the leaves it touches, encodes their text anew and adds the difference on
the way up. The tokenizer's tokens never span white space, so the text around an edit matters
up to the next white space only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.llm.text_hash import RecentRows, word_blocks
from oeekit.llm.word_tokens import WordTokenizer

LEAF_WORDS = 64
_SPACES = " \t\n\v\f\r"
TREE = "struct<chars: array<bigint>, tokens: array<bigint>>"


class Counter:
    """Numbers of tokens of words and texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = WordTokenizer(path)
        self.recent = RecentRows(1, np.int64, bits=20)

    def of_words(self, words: list[bytes]) -> np.ndarray:
        _, starts, ends = self.tokenizer.of_words(words)
        return (ends - starts).reshape(-1, 1)

    def of_text(self, text: str) -> int:
        return len(self.tokenizer.of_text(text))


@lru_cache(maxsize=1)
def token_counter(path: str) -> Counter:
    """The counter of this worker, which keeps its recent words from task to task."""
    return Counter(path)


class CountTree:
    """Sums over runs of a text in heap order: the root is node 1, leaf i is node size + i."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.size = len(chars) // 2

    @classmethod
    def over(cls, chars: np.ndarray, tokens: np.ndarray) -> CountTree:
        size = 1 << max(0, int(len(chars) - 1).bit_length())
        heaps = []
        for leaves in (chars, tokens):
            level, levels = np.pad(leaves, (0, size - len(leaves))), []
            while len(level) > 1:
                levels.append(level)
                level = level[::2] + level[1::2]
            heaps.append(np.concatenate([[0], level, *reversed(levels)]).tolist())
        return cls(*heaps)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf with character `at`, or the last one with any, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, at: int, removed: int, added: str, count) -> tuple[str, int]:
        """Replace `removed` characters at `at` by `added`: the new text and the characters that
        were encoded for it. count(text) gives a text's number of tokens."""
        at = min(max(at, 0), len(text))
        after = min(at + max(removed, 0), len(text))
        (first, begin), (last, start) = self.find(at), self.find(after)
        end = start + self.chars[last + self.size]
        region = text[begin:at] + added + text[after:end]
        while end < len(text) and not region.endswith(tuple(_SPACES)):  # the next leaf's first word goes on here
            last, start = self.find(end)
            stop = start + self.chars[last + self.size]
            region, end = region + text[end:stop], stop
        for leaf in range(first, last + 1):
            if leaf > first and self.chars[leaf + self.size]:
                self.put(leaf, 0, 0)
        self.put(first, len(region), count(region))
        return text[:at] + added + text[after:], len(region)


def _trees(texts: pa.Array, counter: Counter) -> list[CountTree]:
    """The tree of each row, with LEAF_WORDS words in a leaf."""
    starts, tokens = ([[] for _ in range(len(texts))] for _ in range(2))
    length = [0] * len(texts)
    for words in word_blocks(texts, fold_case=False):
        found = counter.recent.get(words, counter.of_words)[:, 0]
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        stops, bounds = np.cumsum(words.counts).tolist(), chars[words.bounds].tolist()
        for i, (stop, n) in enumerate(zip(stops, words.counts.tolist())):
            row = words.first_row + i
            if n:
                first = np.arange(stop - n, stop, LEAF_WORDS)
                starts[row].append(chars[words.starts[first]] - bounds[i] + length[row])
                tokens[row].append(np.add.reduceat(found[:stop], first))
            length[row] += bounds[i + 1] - bounds[i]
    trees = []
    for begin, counts, end in zip(starts, tokens, length):
        edges = np.concatenate([*(begin or [[0]]), [end]]).astype(np.int64)
        edges[0] = 0
        trees.append(CountTree.over(np.diff(edges), np.concatenate(counts or [[0]]).astype(np.int64)))
    return trees


def _tree_column(trees: list[CountTree]) -> pa.Array:
    heaps = [pa.array(h, pa.list_(pa.int64())) for h in ([t.chars for t in trees], [t.tokens for t in trees])]
    return pa.StructArray.from_arrays(heaps, ["chars", "tokens"])


def _counted(batches: Iterator[pa.RecordBatch], text_at: int, tokenizer: str) -> Iterator[pa.RecordBatch]:
    counter = token_counter(tokenizer)
    for batch in batches:
        trees = _trees(batch.column(text_at), counter)
        columns = [*batch.columns, pa.array([t.tokens[1] for t in trees], pa.int64()), _tree_column(trees)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_tokens", "tree"])


def _edited(batches: Iterator[pa.RecordBatch], text_at: int, tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Columns end with n_tokens, tree and edits; encoded_chars replaces the edits."""
    counter = token_counter(tokenizer)
    for batch in batches:
        texts, encoded, trees = [], [], []
        rows = zip(*(batch.column(c).to_pylist() for c in (text_at, batch.num_columns - 2, batch.num_columns - 1)))
        for text, heaps, edits in rows:
            tree, total, new = CountTree(**heaps), 0, text or ""
            for edit in sorted(edits or [], key=lambda e: e["at"], reverse=True):
                new, n = tree.edit(new, edit["at"], edit["removed"] or 0, edit["added"] or "", counter.of_text)
                total += n
            texts.append(new if edits else text)
            encoded.append(total)
            trees.append(tree)
        counts = pa.array([t.tokens[1] for t in trees], pa.int64())
        columns = [*batch.columns[:-3], counts, _tree_column(trees), pa.array(encoded, pa.int64())]
        columns[text_at] = pa.array(texts, batch.column(text_at).type)
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "encoded_chars"])


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add n_tokens and tree, which later edits start from, to every row.

    `tokenizer` is a tokenizer file that the executors can read. Null and empty texts have no
    tokens. Columns of the two names are replaced; all others are kept, and so are repeated rows.
    """
    kept = docs.drop("n_tokens", "tree")
    schema = kept.withColumns({"n_tokens": F.lit(0).cast("bigint"), "tree": F.lit(None).cast(TREE)}).schema
    at = kept.columns.index(text_col)
    return kept.mapInArrow(lambda b: _counted(b, at, tokenizer), schema)


def recount_edited(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Apply the column edits, an array of (at, removed, added), to rows of `count_tokens`.

    An edit replaces `removed` characters at `at` by the text `added`. Positions are those of the
    text before all edits; the last edit comes first, and what lies outside the text is cut off.
    Returns the rows with the new text, n_tokens and tree, and encoded_chars (how much text was
    encoded again) instead of edits. Null edits change nothing; a null text is edited as empty.
    """
    ends = ["n_tokens", "tree", "edits"]
    ordered = docs.select(*(c for c in docs.columns if c not in [*ends, "encoded_chars"]), *ends)
    schema = ordered.drop("edits").withColumn("encoded_chars", F.lit(0).cast("bigint")).schema
    at = ordered.columns.index(text_col)
    return ordered.mapInArrow(lambda b: _edited(b, at, tokenizer), schema)
