"""Document operators against plain versions of the same rules."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from oeekit.llm.language_id import identify_language, train_language_network
from oeekit.llm.licenses import BASE_PHRASES, scan_licenses
from oeekit.llm.main_text import extract_main_text, main_text
from oeekit.llm.mixing import mix_sources
from oeekit.llm.near_duplicates import near_duplicates, superminhash
from oeekit.llm.packing import pack_documents
from oeekit.llm.repeated_passages import remove_repeats
from oeekit.llm.text_hash import BLOCK
from oeekit.llm.token_counts import count_tokens, recount_edited

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(odd_docs):
    rows = odd_docs.collect()
    sets = [_shingles(r.text) for r in rows]
    first = {i: i for i in range(len(rows))}

    def root(i):
        return i if first[i] == i else root(first[i])

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                first[root(a)] = root(b)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root(i)] = min(least.get(root(i), r.doc_id), r.doc_id)
    expected = Counter((r.doc_id, len(sets[i]), least.get(root(i))) for i, r in enumerate(rows))
    found = near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)


def test_signature_estimates_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 500, dtype=np.uint64)
    pair = np.concatenate([values[:400], values[100:]])
    same = [superminhash(pair ^ np.uint64(s), np.repeat([0, 1], 400), 2) for s in range(40)]
    assert abs(np.mean([(s[0] == s[1]).mean() for s in same]) - 0.6) < 0.03


def test_licences_equal_a_word_scan(odd_docs):
    for r, text in zip(*(sorted(x, key=repr) for x in ([(r.doc_id, r) for r in scan_licenses(odd_docs).collect()], [(r.doc_id, r.text) for r in odd_docs.collect()]))):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text[1] or "").lower())
        starts = [i for p in BASE_PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (r[1].n_words, r[1].n_base) == (len(words), len(starts))
        assert (r[1].first_word, r[1].last_word) == ((min(starts), max(starts)) if starts else (None, None))


def test_licence_labels_and_scores(spark):
    # Made-up notices.
    texts = {
        1: "Released under the MIT License.",
        2: "see: the mit license, and the MIT-License",
        3: "licensed under the Apache License, version 2.0; docs are licensed under CC BY-SA 4.0",
        4: "mit has a license; a license by mit",
        5: "GNU Lesser General Public License",
        6: "released under the MIT License " * 3000,
        7: None,
    }
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: (r.n_base, r.base_labels, r.labels) for i, r in found.items()} == {
        1: (1, "mit", "mit"),
        2: (2, "mit", "mit"),
        3: (1, "apache", "apache,apache-2,cc-by-sa"),
        4: (0, "", ""),
        5: (1, "gpl", "gpl,lgpl"),
        6: (3000, "mit", "mit"),
        7: (0, "", ""),
    }
    assert [found[i].score for i in range(1, 8)] == [1.0, 0.6, 1.0, 0.0, 1.0, 1.0, 0.0]
    assert (found[6].first_word, found[6].last_word) == (3, 14998)


def test_mix_takes_whole_words_near_the_targets(odd_docs):
    count = lambda df: sum(len((r.text or "").split()) for r in df.collect())
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert abs(count(mixed) / count(odd_docs) - 1) < 0.02
    assert sorted(map(repr, mix_sources(odd_docs).collect())) == sorted(map(repr, mixed.collect()))


def test_packing_round_trip(odd_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = pack_documents(odd_docs, TOKENIZER, length=256).collect()
    expected = Counter((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1) for r in odd_docs.collect() if r.doc_id != 26)
    texts = {}
    for p in sorted((p for p in pieces if p.doc_id != 26), key=lambda p: (repr(p.doc_id), p.start)):
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, np.uint32).tobytes()) and p.length == len(p.ids)
        assert p.start == len(texts.setdefault(p.doc_id, []))
        texts[p.doc_id] += p.ids
    assert Counter((k, *v) for k, v in texts.items()) == expected
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256


def test_repeated_passage_goes_from_later_documents_only(spark, prose):
    passage = prose(60, 7)
    texts = [prose(50, 1) + " " + passage, prose(50, 2), "word " + passage + " " + prose(50, 3), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert [found[i].text for i in (0, 1, 3, 4)] == [texts[i] for i in (0, 1, 3, 4)]
    assert passage not in found[2].text and found[2].words_removed == 60
    assert "".join(texts[2][s.start : s.end] for s in found[2].kept_spans) == found[2].text


def test_passages_are_cut_to_the_word_wherever_they_begin(spark, prose):
    first, before, after = prose(200, 1).split(), prose(40, 2)[:-1], prose(40, 3).lower()
    copied = {1: first[30:81], 2: first[90:140], 3: first[60:180]}
    texts = {0: " ".join(first)} | {i: " ".join([before[i:], "start", *words, "end", after[i:]]) for i, words in copied.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert {i: r.words_removed for i, r in found.items()} == {0: 0, 1: 51, 2: 0, 3: 120}
    assert found[3].text == f"{before[3:]} start  end {after[3:]}"


def test_passage_across_the_blocks_of_a_long_text(spark, prose):
    long = prose(450_000, 4)
    assert len(long) > 2 * BLOCK
    edge = len(long[:BLOCK].split())
    docs = spark.createDataFrame([(0, " ".join(long.split()[edge - 27 : edge + 28])), (1, long)], "doc_id bigint, text string")
    assert {r.doc_id: r.words_removed for r in remove_repeats(docs).collect()} == {0: 0, 1: 55}


def test_rows_without_id_are_documents_of_their_own(spark, prose):
    docs = spark.createDataFrame([(None, prose(60, 5))] * 3 + [(None, prose(60, 6)), (7, prose(60, 6))], "doc_id bigint, text string")
    found = remove_repeats(docs).collect()
    assert sorted(r.words_removed for r in found) == [0, 0, 60, 60, 60]
    assert [r.words_removed for r in found if r.doc_id == 7] == [0]


def test_language_of_held_out_texts(spark):
    # Made up for the test: two languages with letters of their own.
    make = lambda letters, i: " ".join("".join(letters[(i * 7 + j * k) % len(letters)] for k in range(1, 6)) for j in range(1, 30))
    rows = [(i, make("abcdefg" if i % 2 else "tuvwxyzé", i), "one" if i % 2 else "two") for i in range(60)]
    docs = spark.createDataFrame(rows + [(60, None, None), (61, "12 !?", "one")], "doc_id int, text string, lang string")
    network = train_language_network(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in identify_language(docs, network).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(40, 60))
    assert found[60].lang_pred == found[61].lang_pred == "und"
    assert identify_language(docs, train_language_network(docs.where("false"))).where("lang_pred <> 'und'").isEmpty()


def test_counts_follow_edits(spark, odd_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    edits = [(0, 3, "Pre"), (40, 0, "joined"), (90, 200, ""), (10**7, 5, " end")]
    listed = ", ".join(f"named_struct('at', {a}L, 'removed', {n}L, 'added', '{t}')" for a, n, t in edits)
    counted = count_tokens(odd_docs, TOKENIZER).selectExpr("*", f"array({listed}) AS edits", "text AS old")
    for r in recount_edited(counted, TOKENIZER).collect():
        text = r.old or ""
        for at, n, new in reversed(edits):
            text = text[:at] + new + text[at + n :]
        assert r.text == text and r.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_main_text_leaves_the_rest_of_the_page(spark):
    page = (
        "<body class='has-sidebar'><header><a href=/>Home</a></header><div class=post><h1>A title</h1><p>First &amp; last, some long"
        " text.<p>More,\n really a lot of it, follows.<ul><li>one</ul></div><div id=comments><p>Nice, really, nice text, all in all.</div></body>"
    )
    assert main_text(page) == "A title\nFirst & last, some long text.\nMore, really a lot of it, follows.\none"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<p>")], "page_id bigint, url string, html string")
    assert [r.n_chars > 0 for r in extract_main_text(pages).orderBy("page_id").collect()] == [True, False, False]


def test_main_text_keeps_all_containers_of_the_article():
    short, long = "Some words of an article, " * 8 + "end.", "A quote, with many, many marks, " * 22 + "end."
    parts = f"<h1><a href=/a>Title</a></h1><div><p>{short}</p><p>{short}</p></div><blockquote><p>{long}</p></blockquote><ul><li><a href=/b>Link</a></ul>"
    expected = "\n".join(["Title", short, short, long, "Link"])
    menu = "<nav><a href=/>Home</a></nav>"
    assert main_text(f"<body>{menu}<article>{parts}</article><div>Imprint</div></body>") == expected
    assert main_text(f"<body>{menu}<div><section>{parts}</section></div><div>Imprint</div></body>") == expected
    assert main_text(f"<body><div><a href=/>Home</a></div>{parts}<p>{short}</p></body>") == f"{expected}\n{short}"


def test_main_text_goes_on_after_empty_and_custom_elements():
    page = (
        '<article><p>First, a text <svg class="i"/>with an icon.</p><math/><p>Second, after a formula.</p><button-group><p>Third, in a group.</p>'
        "</button-group><title-bar></title-bar><svg><path/><text>drawn</text></svg><button>Press</button><p>Fourth, at the end.</p></article>"
    )
    assert main_text(page) == "First, a text with an icon.\nSecond, after a formula.\nThird, in a group.\nFourth, at the end."


def test_empty_tables(odd_docs):
    none = odd_docs.where("false")
    for result in (near_duplicates(none), scan_licenses(none), mix_sources(none), pack_documents(none, TOKENIZER), remove_repeats(none), count_tokens(none, TOKENIZER)):
        assert result.isEmpty()
