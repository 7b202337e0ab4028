"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is stored before the next one
reads them. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.llm.language_id import UNDETERMINED, identify_language, train_language_network
from oeekit.llm.mixing import mix_sources
from oeekit.llm.near_duplicates import near_duplicates
from oeekit.llm.packing import pack_documents
from oeekit.llm.repeated_passages import remove_repeats
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Probability of its language that a document needs at least.
SURE = 0.5


def _beside(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`step` over documents whose own columns may have the names that it adds; theirs stay."""
    own = {name: f"_own_{name}" for name in added if name in docs.columns}
    return step(docs.withColumnsRenamed(own)).select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the network recognises, learnt from the labelled ones.

    Null, empty and letterless texts go. Repeated rows and null ids stay as they are.
    """
    network = train_language_network(docs)
    sure = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= SURE)
    return _beside(docs, ["lang_pred", "score"], lambda own: identify_language(own, network).where(sure))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Repeated rows become one. Null and empty texts are near no other, and rows without an id stay.
    """
    dropped = near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go, and so do
    null and blank texts. n_chars follows the text."""
    rest = _beside(docs, ["kept_spans", "words_removed"], remove_repeats).where(r"text RLIKE '\\S'")
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the shares that the sources' weights give; texts without words go. n_chars
    follows the text."""
    return mix_sources(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids; a text without words is its end mark alone."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
