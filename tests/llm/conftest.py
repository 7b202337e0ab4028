"""Small tables that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ro", "ti", "ne", "su", "ka", "lo", "mi") for b in ("nt", "ra", "sel", "dom", "ix", "ure", "og", "ba")]


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of n words, the same for the same seed."""

    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Documents with null, empty, blank, very long, repeated and edited texts."""
    texts = [prose(80, i) for i in range(12)]
    edited = " ".join(["extra", *texts[0].split()[1:]])
    long = prose(300_000, 99)
    rows = [(i, t) for i, t in enumerate(texts)] + [
        (20, None), (21, ""), (22, " \n\t "), (23, "One two."), (24, "ONE two."), (25, texts[3]), (26, texts[3]), (26, texts[3]),
        (27, edited), (28, long), (None, texts[5]), (29, "Released under the MIT License. mit license"), (30, "\U0001d49c é 漢字 !"),
    ]
    return spark.createDataFrame(
        [(i, t, None if i == 4 else "en", None if i in (5, 6) else f"s{(i or 0) % 3}", 7) for i, t in rows],
        "doc_id bigint, text string, lang string, source string, size int",
    )
