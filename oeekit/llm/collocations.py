"""Phrases whose words stand together more often than apart, per language.

Frequent phrases are found as in the SON algorithm. The tasks deal their documents to a fixed
number of shards, and each shard is mined completely at a support lowered in proportion: a phrase
that is frequent overall is frequent in one shard at least. The union of what the shards find is
then counted exactly over all documents. Shards are mined level by level; longer phrases are
only looked at where all pairs in them are frequent in some shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeekit.llm.byte_spans import WordRun, strings, translated, word_runs
from oeekit.llm.hash_filter import hash_filter, passes
from oeekit.llm.text_hash import mix64
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Shards that are mined apart, words of the longest phrase, bytes of text whose phrases are counted together.
SHARDS, LONGEST, COUNTED_BYTES = 4, 4, 3 << 20
#: Rows whose text is folded at once.
TOGETHER = 2_000
#: The filter of candidates has 2**27 bits, which is 16 MB.
FILTER_BITS = 27

_STOP = ord("\n")
#: Lower case for A-Z, a line feed for every byte that ends a piece of text, a space for a tab.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[list(b".,;:!?\n\x0b\x0c\r")] = _STOP
_FOLDED[ord("\t")] = ord(" ")


def _phrases(run: WordRun, languages: np.ndarray, longest: int = LONGEST) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each length from 1 to `longest`, the hash of the phrase that starts at each word, and
    whether its words stand in one piece of one text."""
    stops = np.zeros(len(run.data) + 1, np.int32)
    np.cumsum(run.data == _STOP, out=stops[1:])
    joined = (run.rows[1:] == run.rows[:-1]) & (stops[run.starts[1:]] == stops[run.ends[:-1]])
    hashes, whole = [mix64(run.hashes + languages[run.rows])], [np.ones(len(run.hashes), bool)]
    for more in range(1, min(longest, len(run.hashes))):
        hashes.append(mix64(hashes[-1][:-1] * np.uint64(31) + run.hashes[more:]))
        whole.append(whole[-1][:-1] & joined[more - 1 :])
    return hashes, whole


def _continued(runs: Iterator[WordRun]) -> Iterator[tuple[WordRun, int]]:
    """Runs with the last words of the text that they go on with, and the number of those words."""
    last = None
    for run in runs:
        old = 0
        if last is not None and not len(run.rows):  # only white space, perhaps inside a text
            last = last._replace(data=np.concatenate([last.data, run.data]))
            continue
        if last is not None and len(last.rows) and last.rows[-1] == run.rows[0]:
            old = int((last.rows[-LONGEST + 1 :] == run.rows[0]).sum())
            at = int(last.starts[-old])
            kept = WordRun(last.hashes[-old:], last.rows[-old:], last.starts[-old:] - at, last.ends[-old:] - at, last.data[at:])
            shifted = run._replace(starts=run.starts + len(kept.data), ends=run.ends + len(kept.data))
            run = WordRun(*map(np.concatenate, zip(kept, shifted)))
        yield run, old
        last = run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TOGETHER) for batch in batches for at in range(0, batch.num_rows, TOGETHER))


def _mined(batches: Iterator[pa.RecordBatch], pairs: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """(text, language) to (shard, hash, times): words and pairs, or the longer phrases whose
    pairs the filter `pairs` has."""
    shard = TaskContext.get().partitionId() % SHARDS
    for batch in _parts(batches):
        languages = batch["language"].to_numpy().view(np.uint64)
        for run, old in _continued(word_runs(translated(batch["text"], _FOLDED), COUNTED_BYTES)):
            hashes, whole = _phrases(run, languages, 2 if pairs is None else LONGEST)
            if pairs is not None and len(hashes) > 1:
                frequent = passes(pairs.value, hashes[1]) & whole[1]
                for n in range(2, len(hashes)):
                    size = len(hashes[n])
                    whole[n] = np.logical_and.reduce([frequent[i : i + size] for i in range(n)])
            lengths = range(2) if pairs is None else range(2, LONGEST)
            found = [hashes[n][max(0, old - n) :][whole[n][max(0, old - n) :]] for n in lengths if n < len(hashes)]
            distinct, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(times), shard, np.int32)), pa.array(distinct.view(np.int64)), pa.array(times)],
                ["shard", "hash", "times"],
            )


def _counted(batches: Iterator[pa.RecordBatch], candidates: Broadcast) -> Iterator[pa.RecordBatch]:
    """(text, language, lang) to (lang, words, phrase, times) for phrases that the filter has; the
    empty phrase of 0 words stands for all words."""
    for batch in _parts(batches):
        languages = batch["language"].to_numpy().view(np.uint64)
        for run, old in _continued(word_runs(translated(batch["text"], _FOLDED), COUNTED_BYTES)):
            hashes, whole = _phrases(run, languages)
            rows, sizes = np.unique(run.rows[old:], return_counts=True)
            yield _phrase_rows(batch["lang"], rows, 0, pa.array([""] * len(rows), pa.string()), sizes)
            more_space = np.concatenate([[0], np.cumsum(run.starts[1:] - run.ends[:-1] - 1)])
            for n, (own, valid) in enumerate(zip(hashes, whole)):
                new = np.flatnonzero(valid[max(0, old - n) :]) + max(0, old - n)
                new = new[passes(candidates.value, own[new])]
                _, first, times = np.unique(own[new], return_index=True, return_counts=True)
                first = new[first]
                text = strings(run.data, run.starts[first], run.ends[first + n])
                spaced = pa.array(more_space[first + n] > more_space[first])
                text = pc.replace_with_mask(text, spaced, pc.replace_substring_regex(text.filter(spaced), " +", " "))
                yield _phrase_rows(batch["lang"], run.rows[first], n + 1, text, times)


def _phrase_rows(lang: pa.Array, rows: np.ndarray, words: int, text: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    columns = [lang.take(pa.array(rows)), pa.array(np.full(len(rows), words, np.int32)), text, pa.array(times)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "times"])


def frequent_phrases(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of 1 to 4 words that a language has at least `least` times: lang, words,
    phrase, times. The empty phrase of 0 words has each language's number of words.

    A-Z count as lower case. Words are split at spaces and tabs, and no phrase crosses a line
    break or one of `.,;:!?`. Overlapping occurrences all count. A null language counts as
    `und`, a null text as empty. Repeated rows count each time; other columns are ignored.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    source = docs.select(F.col(text_col).alias("text"), F.xxhash64(lang).alias("language"), lang.alias("lang"))
    mined = "shard int, hash bigint, times bigint"

    def found_in_shards(pairs: Broadcast | None) -> DataFrame:
        rows = source.select("text", "language").mapInArrow(lambda b: _mined(b, pairs), mined)
        local = rows.groupBy("shard", "hash").agg(F.sum("times").alias("times"))
        return local.where(F.col("times") >= -(-least // SHARDS)).select("hash")

    short = materialize(found_in_shards(None), "frequent-pairs")
    long = found_in_shards(hash_filter(short, FILTER_BITS))
    candidates = hash_filter(short.union(long), FILTER_BITS)
    counted = source.mapInArrow(lambda b: _counted(b, candidates), "lang string, words int, phrase string, times bigint")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times")).where((F.col("times") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `most` strongest phrases of 2 to 4 words of each language that occur `least` times or more.

    A phrase that occurs a times and is cut in two parts with l and r occurrences scores
    floor(2000000 * a / (l + r)); its weakest cut counts, the earliest of equal ones. Phrases
    of which 80 % or more stand inside one longer frequent phrase are left out. Returns lang,
    rank (from 1), phrase, a, l, r, n (words of the language) and score; ties go to the more
    frequent phrase, then to the first in code point order. See `frequent_phrases` for how texts
    are read and for nulls; a table without frequent phrases gives no rows.
    """
    counts = materialize(frequent_phrases(docs, least, text_col, lang_col), "phrase-counts")
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    phrases = counts.where("words >= 2")
    inner = "explode(flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(parts, i, n), ' ')))))"
    inside = (
        phrases.where("words > 2")
        .select("lang", "words", "times", F.split("phrase", " ").alias("parts"))
        .select("lang", F.expr(inner).alias("phrase"), "times")
        .groupBy("lang", "phrase")
        .agg(F.max("times").alias("longer"))
    )
    own = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * wide("longer") < 80 * wide("times"))
    )
    cuts = own.select("lang", "phrase", F.col("times").alias("a"), "words", F.expr("explode(sequence(1, words - 1))").alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("head"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("tail"),
    )
    part = lambda name, times: counts.where("words BETWEEN 1 AND 3").select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    scored = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).withColumn(
        "score", F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)")
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= most)
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents table."""
    return collocations(read_table(spark, tables_dir, "documents"))
