"""Encoding texts to token ids with a lexicon of frequent words, and decoding them.

The corpus' frequent words are compiled into a minimal acyclic transducer: words share their
first and last letters' states, and the numbers along a word's path add up to its place in the
lexicon, which names its token ids. Executors map the compiled file into memory. Words that it
doesn't have are merged by the tokenizer itself, so ids never depend on the lexicon.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oeekit.llm.byte_spans import gathered, strings, word_runs
from oeekit.llm.text_hash import Words, word_blocks
from oeekit.llm.word_tokens import WordTokenizer
from oeekit.plans.scratch import new_scratch_folder, store_bytes
from oeekit.sources.tables import read_table

#: Words in a lexicon, the longest of them in bytes, and bytes of text whose words are counted together.
LEXICON_WORDS, LONGEST_WORD, COUNTED_BYTES = 1 << 18, 32, 4 << 20
#: Bytes of ids or of decoded text that go back to Spark together.
OUTPUT_BYTES = 4 << 20


def compile_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A minimal acyclic transducer of sorted distinct words that are not empty.

    Returns sorted arc keys (state * 256 + byte), each arc's target state and number, and which
    states end a word. State 0 is the start.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    counts: list[int] = []  # words that end in or after a state

    def settled(ends: bool, arcs: list[tuple[int, int]]) -> int:
        """The state with these arcs, an equal one of another word if there is one."""
        key = (ends, *arcs)
        if key not in known:
            known[key] = len(states)
            states.append(key)
            counts.append(ends + sum(counts[to] for _, to in arcs))
        return known[key]

    path: list[list] = [[False, []]]  # states of the last word that later words may still change
    last = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], settled(ends, arcs)))

    for word in words:
        settle(len(os.path.commonprefix([last, word])))
        path += [[False, []] for _ in range(len(word) - len(path) + 1)]
        path[-1][0] = True
        last = word
    settle(0)
    start = settled(*path[0])
    renamed = lambda state: start - state  # the start settles last
    keys, targets, numbers = [], [], []
    for state, (ends, *arcs) in enumerate(states):
        before = int(ends)
        for byte, to in arcs:
            keys.append(renamed(state) * 256 + byte)
            targets.append(renamed(to))
            numbers.append(before)
            before += counts[to]
    order = np.argsort(np.array(keys, np.int64))
    final = np.array([s[0] for s in reversed(states)], np.uint8)
    return np.array(keys, np.int64)[order], np.array(targets, np.int64)[order], np.array(numbers, np.int64)[order], final


class Lexicon:
    """A compiled lexicon in a memory-mapped file: the transducer and the ids of each word."""

    @staticmethod
    def compiled(words: list[bytes], tokenizer: WordTokenizer) -> bytes:
        """The content of a lexicon file for distinct words."""
        words = sorted(words)
        ids, starts, ends = tokenizer.of_words(words) if words else (np.zeros(0, np.int64),) * 3
        lengths = ends - starts
        parts = [*compile_words(words), np.concatenate([[0], np.cumsum(lengths)]), ids[gathered(starts, lengths)]]
        parts = [np.ascontiguousarray(p, np.int64) for p in parts]
        return np.array([len(parts), *map(len, parts)], np.int64).tobytes() + b"".join(p.tobytes() for p in parts)

    def __init__(self, path: str):
        mapped = np.memmap(path, np.int64, "r")
        count = int(mapped[0])
        cuts = count + 1 + np.concatenate([[0], np.cumsum(mapped[1 : count + 1])])
        self.keys, self.targets, self.numbers, self.final, self.runs, self.ids = (
            mapped[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())
        )

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word data[start:end] in the lexicon, -1 if it isn't there."""
        out = np.full(len(starts), -1)
        word = np.flatnonzero(ends - starts <= LONGEST_WORD) if len(self.keys) else np.zeros(0, np.int64)
        state, place, at = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64), starts[word]
        while len(word):
            over = at == ends[word]
            accepted = over & (self.final[state] == 1)
            out[word[accepted]] = place[accepted]
            word, state, place, at = word[~over], state[~over], place[~over], at[~over]
            key = state * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[arc] == key
            word, arc, at = word[on], arc[on], at[on] + 1
            state, place = self.targets[arc], place[on] + self.numbers[arc]
        return out


class LexiconEncoder:
    """Token ids of texts under a tokenizer that never joins tokens across white space."""

    def __init__(self, tokenizer: str, lexicon: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.lexicon = WordTokenizer(tokenizer), Lexicon(lexicon)

    def of_block(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each row of the block has."""
        _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        starts, ends = words.starts[first], words.ends[first]
        places = self.lexicon.places(words.data, starts, ends)
        known, unseen = places >= 0, np.flatnonzero(places < 0)
        at, size = self.lexicon.runs[places], np.zeros(len(first), np.int64)
        size[known] = self.lexicon.runs[places[known] + 1] - at[known]
        pool = self.lexicon.ids
        if len(unseen):
            raw = [words.data[a:b].tobytes() for a, b in zip(starts[unseen].tolist(), ends[unseen].tolist())]
            ids, begin, end = self.tokenizer.of_words(raw)
            at[unseen], size[unseen] = begin + len(pool), end - begin
            pool = np.concatenate([pool, ids])
        lengths = size[back]
        sums = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(words.counts)])]
        return pool[gathered(at[back], lengths)].astype("<u4"), np.diff(sums)

    def rows(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        row, parts = 0, []
        for words in word_blocks(column, fold_case=False):
            ids, counts = self.of_block(words)
            for i, own in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                if words.first_row + i != row:
                    yield b"".join(parts)
                    row, parts = words.first_row + i, []
                parts.append(own.tobytes())
        if len(column):
            yield b"".join(parts)


@lru_cache(maxsize=1)
def lexicon_encoder(tokenizer: str, lexicon: str) -> LexiconEncoder:
    """The encoder of this worker, kept from task to task."""
    return LexiconEncoder(tokenizer, lexicon)


def _batches(batch: pa.RecordBatch, values: Iterator, kind: pa.DataType, name: str) -> Iterator[pa.RecordBatch]:
    """The rows of `batch` with one more column, in batches of about OUTPUT_BYTES of it."""
    at, held, size = 0, [], 0
    for value in values:
        held.append(value)
        size += len(value or b"")
        if size >= OUTPUT_BYTES:
            yield _with_column(batch.slice(at, len(held)), held, kind, name)
            at, held, size = at + len(held), [], 0
    if held:
        yield _with_column(batch.slice(at), held, kind, name)


def _with_column(batch: pa.RecordBatch, values: list, kind: pa.DataType, name: str) -> pa.RecordBatch:
    kept = {n: batch[n] for n in batch.schema.names if n != "text" and n != name}
    return pa.RecordBatch.from_pydict(kept | {name: pa.array(values, kind)})


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, lexicon: str) -> Iterator[pa.RecordBatch]:
    encoder = lexicon_encoder(tokenizer, SparkFiles.get(lexicon))
    for batch in batches:
        yield from _batches(batch, encoder.rows(batch["text"]), pa.binary(), "ids")


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to the words that a part of a batch has more than once: word, times."""
    for batch in batches:
        for run in word_runs(batch["text"], COUNTED_BYTES):
            _, first, times = np.unique(run.hashes, return_index=True, return_counts=True)
            often = (times > 1) & (run.ends[first] - run.starts[first] <= LONGEST_WORD)
            words = strings(run.data, run.starts[first[often]], run.ends[first[often]])
            yield pa.RecordBatch.from_arrays([words, pa.array(times[often])], ["word", "times"])


def build_lexicon(docs: DataFrame, tokenizer: str, text_col: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the `size` most frequent words of all texts and hand the file to the executors.

    Returns its name among the session's files. Which words are in it changes the speed of
    encoding, never the ids.
    """
    spark = docs.sparkSession
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_frequent, "word string, times bigint")
    top = counted.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(size)
    words = [row.word.encode() for row in top.collect()]
    folder = new_scratch_folder(spark, "lexicon")
    name = f"lexicon-{posixpath.basename(folder)}"
    spark.sparkContext.addFile(store_bytes(spark, posixpath.join(folder, name), Lexicon.compiled(words, WordTokenizer(tokenizer))))
    return name


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: doc_id and ids, binary little-endian unsigned 32-bit integers.

    `tokenizer` is a tokenizer file that the executors can read and whose tokens never span
    white space. A null, empty or blank text has no ids. Repeated rows and null ids are encoded
    like others, and other columns are ignored.
    """
    lexicon = build_lexicon(docs, tokenizer, text_col)
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(lambda batches: _encoded(batches, tokenizer, lexicon), "doc_id bigint, ids binary")


@lru_cache(maxsize=1)
def _tokens(tokenizer: str) -> list[str]:
    """The token of each id."""
    found = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True)
    out = [""] * (max(found.values()) + 1)
    for token, i in found.items():
        out[i] = token
    return out


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    token = _tokens(tokenizer).__getitem__
    for batch in batches:
        texts = (" ".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch["ids"])
        yield from _batches(batch, texts, pa.string(), "text")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` (doc_id, ids) with the text that the ids stand for, for tokenizers without a
    decoding rule of their own: tokens with a space between them. Null or no ids give an empty text."""
    source = encoded.select("doc_id", "ids")
    return source.mapInArrow(lambda batches: _decoded(batches, tokenizer), "doc_id bigint, ids binary, text string")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of their decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
