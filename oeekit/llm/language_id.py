"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads the bytes of each word in both directions and gives every byte a
probability for each language; a document's probabilities pool those of all its bytes. It is
trained in numpy by backpropagation through time on words of labelled documents. As it sees a
word at a time, a word that occurs often is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeekit.llm.text_hash import RecentRows, word_blocks
from oeekit.sources.tables import read_table

#: Labelled documents and words of each language that training uses at most.
TRAINING_DOCUMENTS, TRAINING_WORDS = 400, 40_000
#: Bytes that the network reads at once; longer words are read in pieces.
SPAN = 16
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """A gated recurrent unit in each direction and a softmax over languages at each byte."""

    def __init__(self, languages: list[str], units: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"out": small(2 * units, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in "fb":  # forward, backward; per byte value and per state: update, reset, candidate
            self.weights |= {f"{way}_byte": small(256, 3 * units), f"{way}_state": small(units, 3 * units)}

    def _run(self, way: str, data: np.ndarray, live: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each byte, (span, words, units)."""
        n = self.units
        table, recur = self.weights[f"{way}_byte"], self.weights[f"{way}_state"]
        state = np.zeros((len(data), n), np.float32)
        states = np.zeros((data.shape[1], len(data), n), np.float32)
        for t in range(data.shape[1]) if way == "f" else range(data.shape[1] - 1, -1, -1):
            seen, held = table[data[:, t]], state @ recur[:, : 2 * n]
            gates = _sigmoid(seen[:, : 2 * n] + held)
            update, reset = gates[:, :n], gates[:, n:]
            candidate = np.tanh(seen[:, 2 * n :] + (reset * state) @ recur[:, 2 * n :])
            new = np.where(live[:, t, None], state + update * (candidate - state), state)
            if keep is not None:
                keep.append((t, state, update, reset, candidate))
            state = states[t] = new
        return states

    def log_probabilities(self, data: np.ndarray, live: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """For each byte of each word, (span, words, languages)."""
        lists = {way: None if keep is None else keep.setdefault(way, []) for way in "fb"}
        states = np.concatenate([self._run(way, data, live, lists[way]) for way in "fb"], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        if keep is not None:
            keep["states"] = states
        return scores - np.log(np.exp(scores).sum(2, keepdims=True))

    def gradients(self, data: np.ndarray, live: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes."""
        n, keep = self.units, {}
        wrong = np.exp(self.log_probabilities(data, live, keep))
        wrong[:, np.arange(len(labels)), labels] -= 1
        wrong *= live.T[:, :, None] / np.float32(live.sum())
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grads["out"] = np.tensordot(keep["states"], wrong, ((0, 1), (0, 1)))
        grads["bias"] = wrong.sum((0, 1))
        back = wrong @ self.weights["out"].T
        for side, way in enumerate("fb"):
            recur = self.weights[f"{way}_state"]
            carried = np.zeros((len(data), n), np.float32)
            for t, state, update, reset, candidate in reversed(keep[way]):
                alive = live[:, t, None]
                total = carried + back[t][:, side * n : (side + 1) * n]
                here = total * alive
                d_candidate = here * update * (1 - candidate**2)
                d_gated = d_candidate @ recur[:, 2 * n :].T
                d_update = here * (candidate - state) * update * (1 - update)
                d_reset = d_gated * state * reset * (1 - reset)
                d_gates = np.concatenate([d_update, d_reset], 1)
                grads[f"{way}_state"][:, : 2 * n] += state.T @ d_gates
                grads[f"{way}_state"][:, 2 * n :] += (reset * state).T @ d_candidate
                np.add.at(grads[f"{way}_byte"], data[:, t], np.concatenate([d_gates, d_candidate], 1))
                carried = np.where(alive, here * (1 - update) + d_gated * reset + d_gates @ recur[:, : 2 * n].T, total)
        return grads

    def fit(self, words: list[bytes], labels: np.ndarray, steps: int = 700, batch: int = 512, rate: float = 0.01) -> None:
        """Adam steps on random words, languages drawn evenly."""
        rng = np.random.default_rng(11)
        data, live, _ = padded(words)
        share = 1 / np.bincount(labels, minlength=len(self.languages))[labels]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        picks = rng.choice(len(data), (steps, batch), p=share / share.sum())
        for step, pick in enumerate(picks, 1):
            for k, g in self.gradients(data[pick], live[pick], labels[pick]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                size = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= size * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probabilities of each word's bytes, averaged over the bytes."""
        data, live, owner = padded(words)
        order = np.argsort(live.sum(1), kind="stable")
        total = np.zeros((len(words), len(self.languages)), np.float32)
        for part in np.array_split(order, max(1, len(order) // 4096)):
            span = int(live[part].sum(1).max(initial=1))
            found = self.log_probabilities(data[part, :span], live[part, :span]) * live[part, :span].T[:, :, None]
            np.add.at(total, owner[part], found.sum(0))
        return total / np.maximum([[len(w)] for w in words], 1)


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut into pieces of SPAN bytes: bytes, which of them are real, each piece's word."""
    pieces = [(i, w[at : at + SPAN]) for i, w in enumerate(words) for at in range(0, len(w), SPAN)]
    data = np.frombuffer(b"".join(p.ljust(SPAN, b"\0") for _, p in pieces), np.uint8).reshape(-1, SPAN)
    lengths = np.array([len(p) for _, p in pieces], np.int64)
    return data, np.arange(SPAN) < lengths[:, None], np.array([i for i, _ in pieces], np.int64)


def _training_words(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, word), up to `most` random words of each document."""
    rng = np.random.default_rng(5)
    for batch in batches:
        langs, found = batch.column(0).to_pylist(), []
        for words in word_blocks(batch.column(1), fold_case=False):
            stops = np.cumsum(words.counts)
            for i, (stop, n) in enumerate(zip(stops, words.counts)):
                for j in rng.choice(n, min(n, most), replace=False) + stop - n if n else ():
                    found.append((langs[words.first_row + i], words.data[words.starts[j] : words.ends[j]].tobytes()[:SPAN]))
        lang, word = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(word, pa.binary())], ["lang", "word"])


def train_language_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on at most TRAINING_DOCUMENTS documents and TRAINING_WORDS words of each label.

    Documents are picked by a hash of their text; null labels and texts are left out. Returns
    None where nothing is labelled.
    """
    source = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    hashed = source.select("lang", F.xxhash64("text").alias("key"))
    spread = F.pmod("key", F.lit(256))
    first = F.row_number().over(Window.partitionBy("lang", spread).orderBy("key"))
    few = hashed.distinct().withColumn("rank", first).where(F.col("rank") <= TRAINING_DOCUMENTS)
    again = F.row_number().over(Window.partitionBy("lang").orderBy("rank", "key"))
    picked = few.withColumn("place", again).where(F.col("place") <= TRAINING_DOCUMENTS).select("lang", "key")
    bounds = picked.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")).orderBy("lang").collect()
    if not bounds:
        return None
    languages = [r.lang for r in bounds]
    most = max(1, TRAINING_WORDS // TRAINING_DOCUMENTS)
    chosen = source.withColumn("key", F.xxhash64("text")).join(F.broadcast(picked), ["lang", "key"], "left_semi")
    rows = (
        chosen.dropDuplicates(["lang", "key"]).select("lang", "text")
        .mapInArrow(lambda b: _training_words(b, most), "lang string, word binary")
        .orderBy("lang", "word")
        .toArrow()
    )
    network = ByteNetwork(languages)
    labels = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    if len(languages) > 1 and len(labels):
        network.fit([bytes(w) for w in rows["word"].to_pylist()], labels)
    return network


def _identified(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None, text_at: int) -> Iterator[pa.RecordBatch]:
    """Adds lang_pred and score to batches whose column text_at holds the texts."""
    count = len(network.languages) if network else 1
    recent = RecentRows(count, np.float32)
    for batch in batches:
        texts = batch.column(text_at)
        scores = np.zeros((batch.num_rows, count))
        for words in word_blocks(texts, fold_case=False) if network else ():
            found = np.concatenate([np.zeros((1, count)), np.cumsum(recent.get(words, network.word_scores), 0, np.float64)])
            stops = np.concatenate([[0], np.cumsum(words.counts)])
            scores[words.first_row : words.first_row + len(words.counts)] += np.diff(found[stops], axis=0)
        sure = np.exp(scores - scores.max(1, keepdims=True))
        sure /= sure.sum(1, keepdims=True)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(network)
        best = sure.argmax(1)
        names = [network.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
        score = np.where(lettered, sure.max(1), 0.0)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(names, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"]
        )


def identify_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, from its whole text alone.

    A null text, one without a letter, and any text where there is no network get `und` and 0.
    Columns of these two names are replaced; all others are kept, and so are repeated rows.
    """
    kept = docs.drop("lang_pred", "score")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    at = kept.columns.index(text_col)
    return kept.mapInArrow(lambda b: _identified(b, network, at), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = train_language_network(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
