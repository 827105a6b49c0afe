"""Corpus operators against brute-force versions, on small tables with odd rows."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import (html_extraction, language_id, ngram_join, packing,
                          quality_rules, source_mixing, suffix_dedup, vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, node string, bucket string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, repeats, nulls and odd characters."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    out = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 5, 8, 40, 120, 300]))) for _ in range(60)]
    passage = " ".join(" ".join(rng.choices(vocabulary, k=12)) + "." for _ in range(5))
    for i in range(0, 30, 3):
        words = out[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
        out[i + 1] += " " + passage + "\n" + "The End.\nThe End."
    out += [out[4], out[4], None, None, "", "  \n\t ", "x", "A B c", "a b C", "ab " * 400, "ab " * 390, "世界 " * 30, "\n\n# $ % a\n a\n a"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the extra columns clash with names used inside the operators
    return spark.createDataFrame([(i, t, "aa" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "n", "b") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = [lower(w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_ngram_join_finds_every_link(docs, texts, nothing):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similarity_classes(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.similarity_classes(nothing).count() == 0


def test_short_texts_with_many_variants_form_one_group(spark):
    # made-up texts: families of a text of 8 words and 100 variants that each add one word
    rng = random.Random(9)
    docs = []
    for family in range(40):
        base = [f"w{rng.randrange(10 ** 9)}" for _ in range(8)]
        docs += [(family * 1000 + n, " ".join(base + ([f"v{rng.randrange(10 ** 9)}"] if n else []))) for n in range(101)]
    found = ngram_join.similarity_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id // 1000 * 1000 for r in found)


def test_repeated_strings_go_except_in_the_first_document(docs, texts, nothing):
    seen, expected = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for p, string in enumerate(strings):
            if string in seen:
                gone[p:p + 50] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), len(data) - len(kept), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_suffix_sorter_orders_like_python():
    rng = np.random.default_rng(3)
    strings = rng.integers(0, 2, (300, 12)).astype(np.uint8)
    order = suffix_dedup.SuffixSorter(strings).sort()
    assert [bytes(strings[i]) for i in order] == sorted(bytes(s) for s in strings)


def test_many_ambiguous_places_are_settled_quickly():
    # made-up surroundings: one common piece of 20 bytes between few different letters
    rng, places = np.random.default_rng(5), 50_000
    before, after = rng.integers(97, 99, (places, 30)).astype(np.uint8), rng.integers(97, 99, (places, 50)).astype(np.uint8)
    after[:, :20] = 120
    room, began = np.full(places, 50), time.perf_counter()
    left, right = suffix_dedup.repeated_around(before, after, np.minimum(room, 30), room, np.arange(places))
    assert time.perf_counter() - began < 4
    first = {}
    for i in range(2000):
        strings = {r: (r, before[i, :r].tobytes(), after[i, :50 - r].tobytes()) for r in range(31)}
        found = [r for r, s in strings.items() if s in first]
        assert (left[i], right[i]) == ((max(found), 50 - min(found)) if found else (0, 0))
        first.update(dict.fromkeys(strings.values(), i))


def test_repeats_go_without_losing_other_columns(docs, texts):
    plain = {r.doc_id: r.kept for r in suffix_dedup.remove_repeats(docs).collect()}
    carried = suffix_dedup.remove_repeats(docs, carry=["lang", "source"]).collect()
    assert {r.doc_id: (r.kept, r.lang, r.source) for r in carried} == {
        r.doc_id: (plain[r.doc_id], r.lang, r.source) for r in docs.collect()}
    assert all((plain[i] is None) == (text is None) for i, text in texts)


def test_quality_counts(docs, texts, nothing):
    references = quality_rules.learn_references(docs)
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, references).collect()}
    for i, text in texts:
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge_quality(nothing, quality_rules.learn_references(nothing)).count() == 0


def test_pieces_cover_every_token_once(docs, texts, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own, at = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start), 0
        for r in own:
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert packing.pack_documents(nothing).count() == 0


@pytest.mark.parametrize("text", ["a<|endoftext|>b <|endoftext|>", " " * 1_000_000 + "x", "x" * 100_000, "a" + "\n" * 5000 + " b", "世界" * 3000 + " end", "a\u00a0 \u2003b"])
def test_encoder_gives_the_ids_of_its_definition(text):
    folder = os.environ["TOKENIZER_DIR"]
    assert packing.load_encoder(folder).encode(text) == Tokenizer.from_file(os.path.join(folder, packing.DEFINITION)).encode(text, add_special_tokens=False).ids


def test_mix_meets_its_targets(docs, texts, nothing):
    rows = source_mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
        assert all(r.taken <= 3 * r.size for r in own)
    assert source_mixing.mix_sources(nothing).count() == 0


def test_budget_is_met_exactly_where_a_subset_exists():
    assert source_mixing.fit_budget([3, 5, 9], [1, 1, 1], 14) == [0, 1, 1]
    assert source_mixing.share_targets([10, 100], [5, 1]) == [30.0, 80.0]


def test_language_of_held_out_documents(spark, data_root, nothing):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = language_id.predict_languages(documents).where("held_out").join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert language_id.predict_languages(nothing).count() == 0


def test_text_without_letters_has_no_language(spark):
    rows = language_id.identify_languages(spark.createDataFrame([(None,), ("",), ("12 %",), ("½ ² ① Ⅷ _",)], "text string"), {"aa": b"some words"}).collect()
    assert {(r.lang_pred, r.rejected) for r in rows} == {("und", True)}


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(700)] + [(700, None), (750, [1.0, None]), (800, [float("nan")] * 4), (900, [0.5, 0.5, 0.5, 0.5])]
    found = {(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.nearest_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()}
    whole = {i: np.floor(np.array(v) * 256) for i, v in vectors if v and None not in v and not np.isnan(v).any()}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert found == expected


def test_large_products_are_exact(spark):
    rng = random.Random(5)
    x = {i: [float(rng.randint(-2_000_000, 2_000_000)) for _ in range(4)] for i in range(150)}
    x[3] = x[4]  # a tie
    found = vector_search.nearest_vectors(spark.createDataFrame(list(x.items()), "vec_id long, embedding array<double>"))
    expected = []
    for q in (0, 50, 100):
        scores = sorted((-sum(int(a) * int(b) * 256 * 256 for a, b in zip(x[q], x[i])), i) for i in x if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_main_text_drops_what_surrounds_it(spark):
    # made-up pages
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>Menu</nav><article><h1>A &amp; B</h1>"
            "<p>One  <b>two</b>\n three<p>Four<div class='comments'>Hi</div></article><footer>Foot</footer></body>")
    plain = [(i, "http://h/x", f"<div>Same line on each page</div><p>Own {i}</p>", "n") for i in range(2, 14)]
    rows = {r.page_id: r for r in html_extraction.extract_main_text(spark.createDataFrame([(0, "http://h/a", page, "n"), (1, None, None, "n"), *plain], "page_id long, url string, html string, host string")).collect()}
    assert rows[0].text == "A & B\nOne two three\nFour" and rows[0].n_chars == 24
    assert rows[1].text == "" and rows[5].text == "Own 5"


@pytest.mark.parametrize("wrapper", ['<form id="aspnetForm">', '<div class="site-content has-sidebar">', '<div class="page widget">', '<div id="comments-open">'])
@pytest.mark.parametrize("article", ["article", "div"])
def test_wrappers_keep_the_article(wrapper, article):
    # a made-up page
    page = f"<body>{wrapper}<{article}><p>The text of the page.</p></{article}><div class='sidebar'>Side</div></body>"
    assert [text for text, *_ in html_extraction.page_blocks(page)] == ["The text of the page."]


def test_long_comments_are_no_article():
    # a made-up page
    page = "<p>Short text.</p><div id='comments'><p>A comment that is longer than the text.</p></div>"
    assert [text for text, *_ in html_extraction.page_blocks(page)] == ["Short text."]


@pytest.mark.parametrize("name", ["share-price", "ad-hoc", "notice-period"])
def test_names_that_only_touch_on_a_menu_keep_their_text(name):
    # made-up pages
    page = f"<article><p>The first part.</p><div class='{name}'><p>The price fell.</p></div><div class='{name}'><a href='/'>More</a></div><div class='share-buttons'>Send</div></article>"
    assert [text for text, *_ in html_extraction.page_blocks(page)] == ["The first part.", "The price fell."]


@pytest.mark.parametrize("piece, blocks", [("<div>", 0), ("<div>a", 20000), ("<article><div>a b", 20000), ("<div>a</i>", 20000), ("<div class='menu'>", 0)])
def test_deep_nesting_takes_time_in_proportion(piece, blocks):
    start = time.process_time()
    assert len(html_extraction.page_blocks(piece * 20000)) == blocks
    assert time.process_time() - start < 10


def test_template_is_told_by_pages_and_share(spark):
    # made-up pages: a line on 4 of 8 pages
    pages = spark.createDataFrame([(i, "http://a/x", f"<p>Own text of page {i}.</p>" + "<div>One line</div>" * (i < 4)) for i in range(8)], "page_id long, url string, html string")
    def kept(**limits):
        return "One line" in html_extraction.extract_main_text(pages, **limits).where("page_id = 0").first().text
    assert not kept(least_pages=4, least_share=0.5) and kept(least_pages=5, least_share=0.5) and kept(least_pages=4, least_share=0.6)
    assert not kept(least_pages=4, least_share=0.6, many_pages=4)


def test_template_within_articles_goes(spark):
    # made-up pages: a sign-up text in each article, one article on many pages, a template on part of a large host
    sign_up = "<div class='x1'><h3>Our letter</h3><p>Get the news of the week by mail.</p></div>"
    own = [(i, "http://a/x", f"<article><h2>Summary</h2><p>This is the own text of page {i}.</p>{sign_up}</article>") for i in range(20)]
    copies = [(i, "http://b/x", "<article><p>One article that many pages hold.</p><p>It has a second part.</p></article>") for i in range(20, 40)]
    large = [(i, "http://c/x", f"<main><p>This is the own long text of page number {i}.</p>{sign_up if i < 700 else ''}</main>") for i in range(100, 4000)]
    rows = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(own + copies + large, "page_id long, url string, html string")).collect()}
    assert rows[7] == "Summary\nThis is the own text of page 7."
    assert rows[25] == "One article that many pages hold.\nIt has a second part."
    assert rows[150] == "This is the own long text of page number 150."


def test_long_text_without_common_words_is_rejected(spark):
    # made-up texts: a third of the words of each are common ones
    rng = random.Random(5)
    common, rare = (["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n)] for n in (64, 20000))
    clean = [" ".join(rng.choice(common if rng.random() < 0.33 else rare) for _ in range(rng.randint(300, 600))) for _ in range(200)]
    odd = [" ".join(rng.choices(rare, k=400)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(clean + odd)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.judge_quality(docs, quality_rules.learn_references(docs)).where("kept").collect()}
    assert kept == set(range(200))


def test_folded_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    sets = [np.sort(base[:n]) for n in (5000, 4096, 4000, 2500)]
    sketch = ngram_join.sketches(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])), 2048, per_element=True)
    assert [len(s.as_py()) for s in sketch] == [1024, 512, 512, 512]
    whole, part = (ngram_join._folded(sketch, np.array(rows), 512) for rows in ([0, 0], [2, 3]))
    assert ngram_join._near(whole, part, np.array([9000, 7500])).tolist() == [True, False]


def test_sets_with_many_common_signatures_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMMON", 4)
    # 20 equal sketches: no pair is ruled out, and all share 50 signatures
    nodes = spark.range(1, 21).selectExpr("id as node", "10L as size", "cast(repeat('x', 32) as binary) as sketch")
    shared = nodes.selectExpr("node", "explode(sequence(1L, 50L)) as signature")
    assert sorted(tuple(r) for r in ngram_join.families(shared).select("node").collect()) == [(n,) for n in range(1, 21)]
    pairs = ngram_join.second_pairs(shared, nodes, nodes.selectExpr("node", "node as component")).collect()
    assert {(r.a, r.b) for r in pairs} == {(a, b) for b in range(1, 21) for a in range(1, b)}


def test_large_texts_that_share_a_signature_are_told_apart(spark, monkeypatch):
    # made-up texts of 3,000 random words; nothing but the signature given below brings them together
    rng, given, join = random.Random(3), [], ngram_join.linked_components
    docs = [(i, " ".join(str(rng.randrange(1 << 30)) for _ in range(3000))) for i in range(ngram_join.COMMON + 8)]
    monkeypatch.setattr(ngram_join, "linked_components", lambda shared, outlines, *rest: given.append(outlines) or join(shared, outlines, *rest))
    ngram_join.similarity_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    shared = given[0].selectExpr("1L as signature", "node")
    alone = shared.selectExpr("node", "node as component")
    assert shared.count() == len(docs) and ngram_join.second_pairs(shared, given[0], alone).count() == 0
