"""Licence notices in documents, by a positional index of rare words.

Each notice is a short text with a key phrase. A document is looked at for the notices whose
key phrase it has the words of. Each place of one of the two phrase words that are rarest in the
whole corpus says where the phrase would begin; it may stand where both say the same. There it must
match word by word, and the share of the notice's words at their relative positions gives the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: A word of a text whose letters A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count as base places, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices: label, text and the key phrase in it that must be there.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl-3", "gnu general public license version 3", "general public license version 3"),
    ("gpl-2", "gnu general public license version 2", "general public license version 2"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "distributed under the bsd license", "bsd license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by", "creative commons attribution license", "creative commons attribution"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution and use in source and binary forms"),
]


def _notice_table(spark: SparkSession) -> DataFrame:
    rows = []
    for label, notice, phrase in NOTICES:
        words, key = notice.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rows.append((label, phrase, words, key, at))
    return spark.createDataFrame(rows, "label string, phrase string, notice array<string>, key array<string>, key_at int")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in every whole text.

    Returns one row per input row: doc_id, n_words, n_base (places of the base phrases),
    first_word and last_word (the smallest and largest of those places, counting words from 0;
    null without any), base_labels and labels (distinct, sorted, joined by commas; empty without
    any) and score (the largest share of a notice that stands around its key phrase).

    A null text counts as empty. Repeated rows and null ids are scanned like others, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    notices = _notice_table(spark)
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for _, notice, _ in NOTICES for w in notice.split()})))
    keys = F.array(*(F.array(*map(F.lit, phrase.split())) for phrase in sorted({p for _, _, p in NOTICES})))
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), F.lit(0))
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), words.alias("words"))
    known = split.withColumn("known", F.array_intersect("words", vocabulary))
    complete = F.exists(keys, lambda key: F.size(F.array_except(key, "known")) == 0)
    read = materialize(
        known.select("row", "doc_id", F.size("words").cast("bigint").alias("n_words"), "known", F.when(complete, F.col("words")).alias("words")),
        "licence-words",
    )
    count = read.count()
    seen = read.select(F.explode("known").alias("word")).groupBy("word").agg(F.log(count / F.count(F.lit(1))).alias("idf"))
    rarest = (
        notices.select("phrase", F.posexplode("key").alias("key_word_at", "word"))
        .join(seen, "word")
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_set(F.struct("idf", F.col("key_word_at").alias("at"), "word")), asc=False).alias("rare"))
    )
    index = F.broadcast(notices.join(rarest, "phrase").select("label", "phrase", "notice", "key", "key_at", "rare"))
    present = read.where("words IS NOT NULL").select("row", "words", F.explode("known").alias("word"))
    candidates = present.join(index, F.col("word") == F.col("rare")[0]["word"])
    begins = "filter(transform(words, (w, i) -> if(w = get(rare, {0}).word, i - get(rare, {0}).at, -1)), i -> i >= 0)"
    both = f"array_intersect({begins.format(0)}, {begins.format(1)})"
    same = "size(filter(transform(notice, (w, i) -> get(words, at - key_at + i) = w), same -> same)) / size(notice)"
    # Only places and shares leave the array functions, so a text isn't copied for each of its places.
    places = f"transform(filter({both}, at -> slice(words, at + 1, size(key)) = key), at -> struct(at AS at, {same} AS share))"
    base = F.element_at(F.create_map(*(F.lit(x) for pair in BASE_PHRASES.items() for x in pair)), F.col("phrase"))
    found = candidates.select("row", "label", base.alias("base"), F.inline(F.expr(places)))
    base_at = F.when(F.col("base").isNotNull(), F.col("at").cast("bigint"))
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    matched = found.groupBy("row").agg(
        F.count(base_at).alias("n_base"),
        F.min(base_at).alias("first_word"),
        F.max(base_at).alias("last_word"),
        joined("base").alias("base_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    return read.select("row", "doc_id", "n_words").join(matched, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of the whole documents table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
