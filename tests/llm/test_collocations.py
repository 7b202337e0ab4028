"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from oeekit.llm import collocations as c


def by_hand(rows, least, most):
    """The contract word by word, with Python's unbounded integers."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            parts = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(parts)
            counts.update((lang, *parts[i : i + n]) for n in range(1, 5) for i in range(len(parts) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    covered = set()
    for (lang, *parts), a in frequent.items():
        for n in range(2, len(parts)):
            for i in range(len(parts) - n + 1):
                inner = (lang, *parts[i : i + n])
                if 100 * a >= 80 * counts[inner]:
                    covered.add(inner)
    found = {}
    for (lang, *parts), a in frequent.items():
        if (lang, *parts) not in covered:
            cuts = [(counts[(lang, *parts[:k])], counts[(lang, *parts[k:])]) for k in range(1, len(parts))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(parts).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1)
    )


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, with odd separators, letters beyond ASCII and repeated rows."""
    rng = random.Random(5)
    words = ["new", "York", "city", "É", "é", "of", "the", "漢字", "a b", "x" * 40]
    ends = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "; ", "\r\n"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "en", "fr", None, "und"]), text(rng.randrange(60))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, " \n "), ("de", "alone"), ("en", text(3000))] + [("fr", "new York  city New\tyork")] * 40


@pytest.mark.parametrize("least, most, size", [(30, 2000, 16 << 20), (9, 7, 1000), (1, 50, 1)])
def test_phrases_match_a_plain_count(spark, texts, monkeypatch, least, most, size):
    monkeypatch.setattr(c, "COUNTED_BYTES", size)
    docs = spark.createDataFrame([(*row, 1) for row in texts], "lang string, text string, score int").repartition(5)
    found = sorted(map(tuple, c.collocations(docs, least, most).collect()))
    assert found == by_hand(texts, least, most) and found


def test_phrases_go_on_where_a_long_text_is_cut(spark, monkeypatch):
    """A text of several blocks without any stop, among them one of white space only."""
    text = "red green blue " * 150_000 + " " * 3_000_000 + "red green blue " * 10
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    monkeypatch.setattr(c, "COUNTED_BYTES", 1)
    counts = {row.phrase: row.times for row in c.frequent_phrases(docs).collect()}
    n = 150_010
    assert counts == {
        "": 3 * n, "red": n, "green": n, "blue": n, "red green": n, "green blue": n, "blue red": n - 1,
        "red green blue": n, "green blue red": n - 1, "blue red green": n - 1,
        "red green blue red": n - 1, "green blue red green": n - 1, "blue red green blue": n - 1,
    }


def test_no_documents(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
