"""Token ids through the lexicon against the tokenizer itself."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from oeekit.llm import lexicon as x


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_transducer_shares_endings_and_numbers_words():
    words = sorted(stem + end for stem in (b"walk", b"talk", b"w", b"\xc3\xa9t") for end in (b"", b"ed", b"ing", b"s"))
    keys, targets, numbers, final = x.compile_words(words)
    assert len(final) < 16  # a plain tree would have 32 states

    def number(word):
        state = place = 0
        for byte in word:
            arc = np.searchsorted(keys, state * 256 + byte)
            if arc == len(keys) or keys[arc] != state * 256 + byte:
                return None
            state, place = targets[arc], place + numbers[arc]
        return place if final[state] else None

    assert [number(w) for w in words] == list(range(len(words)))
    assert [number(w) for w in (b"", b"wal", b"walks!", b"z", b"talkin")] == [None] * 5


def test_round_trip_matches_the_tokenizer(spark, odd_docs, tokenizer):
    """Odd rows, and made-up texts with special tokens, contractions and composed letters."""
    odd = ["<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "it's we'll 'tis 12 345", "é ́x   a b", "İstanbul ΣΑΣ ß", "\x00\x85 \x1c"]
    docs = odd_docs.select("doc_id", "text", "size").union(spark.createDataFrame([(100 + i, t, 1) for i, t in enumerate(odd * 3)]))
    found = x.decode_ids(x.encode_texts(docs, tokenizer), tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    expected = []
    for row in docs.collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id, np.array(ids, "<u4").tobytes(), plain.decode(ids, skip_special_tokens=False)))
    key = lambda row: (row[0] is None, row[0] or 0, bytes(row[1]))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_words_outside_the_lexicon_are_merged_the_same(spark, prose, tokenizer):
    docs = spark.createDataFrame([(i, prose(200, i)) for i in range(20)], "doc_id long, text string")
    whole = x.encode_texts(docs, tokenizer).collect()
    name = x.build_lexicon(docs, tokenizer, size=3)
    few = docs.mapInArrow(lambda b: x._encoded(b, tokenizer, name), "doc_id long, ids binary").collect()
    assert sorted(whole) == sorted(few)


def test_digests_of_the_documents_table(spark, small_tables, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    found = x.document_token_digests(spark, small_tables).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        digest = lambda data: hashlib.sha256(data).hexdigest()
        decoded = plain.decode(ids, skip_special_tokens=False).encode()
        assert tuple(row)[1:] == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded))


def test_no_documents(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert x.decode_ids(x.encode_texts(docs, tokenizer), tokenizer).count() == 0
