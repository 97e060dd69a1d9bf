"""The text operators on small made-up rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from rostercraft.llm import byte_pairs, language, packing, passages, sharding, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "time river stone cloud garden window letter music paper winter summer market bridge silver forest".split()


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(words))


def frame(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


ODD = [None, "", " \t\n", "one", "one two", "one two three", "ÉÀ ½ 👍🏽 'll x", "A" * 70_000, prose(1, 3000), prose(1, 3000)]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_shared_passages_are_cut_once(spark):
    shared, alone = prose(7, 60), [prose(i, 80) for i in range(10, 14)]
    texts = [alone[0], f"{alone[1]} {shared} {alone[2]}", f"{shared} {alone[3]}", None, "", alone[0]]
    found = {r["doc_id"]: r for r in passages.deduplicated_passages(frame(spark, texts), "doc_id", "text").collect()}
    assert [found[i]["text"] for i in (0, 1, 3, 4, 5)] == [*texts[:2], None, "", ""]
    left = found[2]["text"]
    assert left.endswith(alone[3]) and len(left.split()) < 100
    assert [(s["start"] < s["end"]) for s in found[2]["removed_spans"]] == [True]
    assert passages.deduplicated_passages(frame(spark, []), "doc_id", "text").count() == 0


def test_phrases_of_several_documents_are_no_passage(spark):
    phrases = [prose(i, 12) for i in range(300, 340)]
    texts = [f"{prose(i, 30)} {p} {prose(i + 500, 30)}" for i, p in enumerate(phrases)] + [" ".join(phrases)]
    found = {r["doc_id"]: r["text"] for r in passages.deduplicated_passages(frame(spark, texts), "doc_id", "text").collect()}
    assert found == dict(enumerate(texts))


@pytest.mark.parametrize("first, count", [(0x4E00, 3000), (0x0E01, 46), (0x3041, 80)])
def test_shared_passages_without_blanks(spark, first, count):
    """Random Chinese, Thai and Japanese characters."""

    def signs(seed: int, size: int) -> str:
        chosen = random.Random(seed)
        return "".join(chr(first + chosen.randrange(count)) for _ in range(size))

    shared, alone = signs(1, 500), [signs(i, 300) for i in range(2, 6)]
    texts = [alone[0] + shared + alone[1], alone[2] + shared + alone[3], alone[0]]
    found = [r["text"] for r in passages.deduplicated_passages(frame(spark, texts), "doc_id", "text").orderBy("doc_id").collect()]
    assert found[0] == texts[0] and len(found[2]) < 100
    assert found[1].startswith(alone[2]) and found[1].endswith(alone[3]) and len(found[1]) < 750


def test_insertions_move_no_other_run():
    text = prose(3, 4000)
    before, after = passages.run_digests(text), passages.run_digests("a few new words " + text)
    assert len(set(before) - set(after)) <= 2


def test_packing_places_every_token_once(spark, tokenizers):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    pieces = packing.packed_pieces(frame(spark, ODD)).toPandas()
    for doc, text in enumerate(ODD):
        ids, at = coder.encode(text or "", add_special_tokens=False).ids + [1], 0
        for piece in pieces[pieces.doc_id == doc].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[at : at + piece.length], "<u4").tobytes())
            at += piece.length
        assert at == len(ids)
    sizes = []
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]]
        sizes.append(ends[-1])
    assert set(sizes[:-1]) == {packing.SEQUENCE_LENGTH}
    assert packing.packed_pieces(frame(spark, [])).count() == 0


def test_byte_pairs_equal_the_tokenizer_and_decode_back(spark, tokenizers):
    import tiktoken

    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    coder = tiktoken.Encoding("whole texts", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    table = byte_pairs.token_table(ranks)
    found = {r["doc_id"]: r["ids"] for r in byte_pairs.encode_texts(frame(spark, ODD), "doc_id", "text", ranks).collect()}
    for doc, text in enumerate(ODD):
        assert found[doc] == coder.encode_ordinary(text or "")
        decoded = byte_pairs.decode_ids(byte_pairs.pa.array(found[doc], "int32"), table)
        assert hashlib.sha256(decoded).digest() == hashlib.sha256((text or "").encode()).digest()
    assert byte_pairs.encode_texts(frame(spark, []), "doc_id", "text", ranks).count() == 0


def test_toxic_words_are_learned_and_restored(spark):
    """The insults are made up for this test."""
    texts = [prose(i, 40) + (" you grumblef" if i % 4 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    asked = [*texts, "you GRUMBLEF", "you gr*mbl3f", "g r u m b l e f", "grumbleeeeef", None, "", prose(999, 30)]
    asked += ["you grumbl3f", "ggrumblef", "g  r  u  m  b  l  e  f", "you gr*mblef"]
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(frame(spark, asked), labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert min(scores[i] for i in (200, 201, 202, 203, 207, 208, 209, 210)) >= 0.5 > max(scores[204], scores[205], scores[206])
    assert toxicity.toxicity_scores(frame(spark, []), labels.limit(0)).count() == 0


def test_disguises_are_read_together(monkeypatch):
    """A made-up language of few words, written with spaces, digits and masks at once."""
    words = "grumbler sneezed wobbly" * 3
    codes = toxicity.symbol_table()[np.frombuffer(" ".join(words.split() * 50).encode("utf-32-le"), "<u4")]
    counts = np.zeros((toxicity.SYMBOLS,) * 3, np.int64)
    np.add.at(counts, (codes[:-2], codes[1:-1], codes[2:]), 1)
    restorer = toxicity.Restorer(counts)
    for text in ("g r u m b l e r", "g r u m b l 3 r", "w 0 b b l y", "g r * m b l e r", "w*bbly", "g.r.u.m.b.l.3.r"):
        assert {"grumbler", "wobbly"} & restorer.words(text), text
    assert restorer.words("1 2 3 4") == set() and "a" in restorer.words("a 1 2")
    long = "gr*mbler-sne*zed-w0bbl*-" * 9
    whole = restorer.read_masked(long)
    monkeypatch.setattr(toxicity, "MASKED_PIECE", 7)
    assert restorer.read_masked(long) == whole


def test_languages_by_fused_evidence(spark):
    """Two invented languages that differ in their syllables."""
    chosen = random.Random(2)

    def text(language: str) -> str:
        return " ".join("".join(chosen.choice(syllables[language]) for _ in range(3)) for _ in range(60))

    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ver", "ung"]}
    rows = [(i, text(x), x, "org", f"{x}.org", f"www.{x}.org") for i, x in enumerate(["aa", "bb"] * 40)]
    rows += [(100, text("aa"), "bb", None, None, None), (101, text("bb"), None, "org", "new.org", "new.org")]
    rows += [(102, None, "aa", None, None, None), (103, "12 34 !", None, None, None, None)]
    evidence = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, domain string, host string")
    found = {r["id"]: r for r in language.identify_languages(evidence).collect()}
    assert len(found) == len(rows) and all(found[i]["language"] == r[2] for i, r in enumerate(rows[:80]))
    assert (found[100]["language"], found[101]["language"], found[102]["language"]) == ("aa", "bb", "aa")
    assert [found[i]["accepted"] for i in (100, 101, 102, 103)] == [True, True, False, False]
    assert language.identify_languages(evidence.limit(0)).count() == 0


def test_rare_languages_are_kept(spark):
    """Invented languages: one in 2,000 rows declares ``cc`` or ``dd``, and ``dd`` has too little text for a model."""
    chosen = random.Random(4)

    def text(syllables: str, words: int) -> str:
        return " ".join("".join(chosen.choice(syllables.split()) for _ in range(3)) for _ in range(words))

    rows = [(i, text("ka to mi", 9), "aa") for i in range(6000)]
    rows += [(6000 + i, text("schu ver ung", 300), "cc") for i in range(3)] + [(6003, text("pel dro", 5), "dd"), (6004, text("schu ver ung", 50), None)]
    evidence = spark.createDataFrame(rows, "id long, text string, declared string").selectExpr("*", "string(null) suffix", "string(null) domain", "string(null) host")
    found = {r["id"]: (r["language"], r["accepted"]) for r in language.identify_languages(evidence).filter("id >= 5999").collect()}
    assert found == {5999: ("aa", True), 6000: ("cc", True), 6001: ("cc", True), 6002: ("cc", True), 6003: ("dd", True), 6004: ("cc", True)}


def test_matrix_lines_and_columns_add_up():
    matrix = sharding.communication_matrix([5, 0, 17, 3], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 3] and matrix.sum(axis=0).tolist() == [7, 6, 6, 6]


URLS = [
    (None, "", "", None, "allow"),
    ("www.example.com/en/", "", "", None, "allow"),
    ("http://WWW.Example.com/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://x.net/fr/#a", "x.net", "/fr/", "net/fr/", "block"),
    ("http://x.net/fr", "x.net", "/fr", None, "allow"),
    ("://", "", "", None, "allow"),
]


@pytest.mark.parametrize("bound", [url_filter.MAX_PACKED_RULES, 2])
def test_url_rules(spark, monkeypatch, bound):
    monkeypatch.setattr(url_filter, "MAX_PACKED_RULES", bound)
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(URLS)], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "verdict string, host string, path string")
    found = {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(pages, "page_id", "url", rules).collect()}
    assert found == {i: u[1:] for i, u in enumerate(URLS)}
    assert url_filter.judge_urls(pages, "page_id", "url", rules.limit(0)).filter("verdict = 'allow'").count() == len(URLS)


def test_markup_goes_in_linear_time():
    """Made-up pages, some with marks that nothing closes."""
    page = "a<b>c</b> <!-- x > y -->d<SCRIPT a>if (1 < 2) {}</script >e<style>p{}</style>f < g"
    assert language.without_markup(page).split() == ["a", "c", "d", "e", "f", "<", "g"]
    assert language.without_markup("a<!-- b>c<script>d").split() == ["a", "c", "d"]
    assert language.without_markup("<!--" * 300_000 + "x") == "<!--" * 300_000 + "x"
    assert language.without_markup("<!-->" * 200_000).strip() == ""


def test_sources_tell_apart_texts_alike(spark):
    """Two made-up languages with the same words; only the source tells them apart."""
    rows = [(i, prose(i, 60), ("aa", "bb")[i % 2] if i < 60 else None, f"s{i % 2}", 1) for i in range(62)]
    rows[61] = (61, rows[60][1], None, "s1", 1)
    found = {r["doc_id"]: r["language"] for r in language.document_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[60], found[61]) == ("aa", "bb")


def test_long_hosts_and_equal_rules(spark):
    rules = [("allow", "x.test", "/a"), ("block", "x.test", "/a"), ("allow", "x.test", "/a")]
    host = "a." * 300_000
    for bound in (url_filter.host_suffixes(host + "x.test", 6), url_filter.host_suffixes("x.test", 6)):
        assert bound == ["x.test", "test"]
    pages = spark.createDataFrame([(1, f"http://{host}x.test/a"), (2, "http://x.test/b")], "id long, url string")
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    rows = pages.select("id", "url")
    for found in (url_filter.judge_urls(pages, "id", "url", table), url_filter.judge_by_join(rows, table, "allow")):
        assert {r["id"]: (r["rule"], r["verdict"]) for r in found.collect()} == {1: ("x.test/a", "block"), 2: (None, "allow")}


def test_columns_with_any_name_stay(spark):
    names = ["place", "start", "cell", "_cell", "lot", "_id", "id", "row", "repeated", "cut", "digest"]
    rows = [(i, prose(3, 50), *range(i, i + len(names))) for i in range(9)]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = [f"`{n}`" for n in ["doc_id", *names]]
    expected = {(r[0], *r[2:]) for r in rows}
    assert {tuple(r) for r in sharding.shard_rows(table, 3).select(*kept).collect()} == expected
    assert {tuple(r) for r in passages.deduplicated_passages(table, "doc_id", "text").select(*kept).collect()} == expected


def slow_passages(texts: list[str], words: int) -> list[set[int]]:
    """The words of each text that lie in a row of so many that an earlier text has too."""
    seen, found = set(), []
    for text in texts:
        own = text.split()
        runs = [" ".join(own[i : i + words]) for i in range(len(own) - words + 1)]
        found.append({w for i, r in enumerate(runs) if r in seen for w in range(i, i + words)})
        seen |= set(runs)
    return found


def test_shared_passages_against_all_runs_of_words(spark):
    """Made-up texts that share passages of 10 to 90 words: nothing new is cut, little that is shared stays."""
    chosen, shared = random.Random(8), [prose(1000 + i, 10 + 10 * i) for i in range(9)]
    texts = [" ".join(x for n in range(3) for x in (prose(chosen.randrange(10**6), 30), chosen.choice(shared))) for _ in range(40)]
    found = {r["doc_id"]: r["removed_spans"] for r in passages.deduplicated_passages(frame(spark, texts), "doc_id", "text").collect()}
    due = caught = 0
    for i, (text, least, most) in enumerate(zip(texts, slow_passages(texts, 50), slow_passages(texts, passages.RUN_WORDS), strict=True)):
        places = [m.span() for m in re.finditer(r"\S+", text)]
        cut = {w for w, (a, b) in enumerate(places) if any(s["start"] <= a and b <= s["end"] for s in found[i])}
        assert cut <= most
        due, caught = due + len(least), caught + len(least & cut)
    assert due > 500 and caught > 0.8 * due  # a few words at either end of a passage may stay
