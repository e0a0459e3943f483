"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests.  ``ODD`` holds a null and an empty text,
blanks, repeated rows, a text without an id, unusual characters and a long text.
"""

import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkweave.llm.decontamination import find_benchmark_passages
from linkweave.llm.language_id import identify_languages, train_language_model
from linkweave.llm.main_text import default_tree, extract_main_text, main_text
from linkweave.llm.near_duplicates import near_duplicate_components
from linkweave.llm.packing import pack_pieces, plan_sequences, token_pieces
from linkweave.llm.quality_rules import COUNTS, keeps, learn_rules, text_statistics
from linkweave.llm.repeated_passages import remove_repeated_passages
from linkweave.llm.token_counts import MARK, count_tokens, unigram_pieces
from linkweave.llm.token_shards import (compress, compress_words, decompress, decompress_span, read_documents, read_token_range,
                                        read_token_shards, rule_lengths, write_token_shards)
from linkweave.llm.tokens import vocabulary_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string, offset string, row string, n string"


def words(rng, count, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(count)]


def odd_texts():
    rng = random.Random(1)
    base = words(rng, 200)
    near = base[:50] + ["changed"] + base[51:]
    return [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "One"), (5, "One"), (None, "no id here"), (6, " ".join(base)),
            (7, " ".join(near)), (8, " ".join(base).upper()), (9, "Ünïcode — ‘quotes’ ٣ \x85 it's don't <|endoftext|> 日本語"),
            (10, " ".join(words(rng, 6000))), (11, "a  b   c "), (12, "\n".join(["same line here"] * 4 + ["other"])),
            (13, "ä" * 900), (14, " ".join(base[:120] + words(rng, 80)))]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "o", "r", "n") for i, t in odd_texts()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def definition():
    return vocabulary_definition()


@pytest.fixture(scope="module")
def encode(definition):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(odd, definition, encode):
    capacity = 64
    pieces = token_pieces(odd, definition, capacity).withColumn("sequence_id", F.lit("replaced"))
    found = pack_pieces(pieces, capacity).toPandas()
    want = Counter()
    for i, text in odd_texts():
        ids = np.array([*encode(text), 0], "<u4")
        want.update((i, at, ids[at:at + capacity].tobytes()) for at in range(0, len(ids), capacity))
    got = Counter((None if pd.isna(r.doc_id) else int(r.doc_id), r.start, bytes(r.ids)) for r in found.itertuples())
    assert got == want
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= capacity


def test_plan_is_close_to_the_bound():
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 1500, 4000), minlength=2049)
    plan = plan_sequences(counts, 2048)
    used = Counter()
    for times, pattern in plan:
        assert sum(k * n for k, n in pattern.items()) <= 2048
        used.update({k: n * times for k, n in pattern.items()})
    assert all(used[k] == n for k, n in enumerate(counts))
    assert sum(t for t, _ in plan) <= 1.01 * -(-(counts * np.arange(2049)).sum() // 2048)


def test_shards_round_trip(spark, odd, definition, encode, scratch):
    write_token_shards(odd, definition, f"{scratch}/shards")
    found = read_token_shards(spark, f"{scratch}/shards").orderBy("start").collect()
    start = 0
    for row in found:
        assert row.start == start
        start += row.n_tokens
    want = Counter((i, np.array([*encode(t), 1], "<u4").tobytes()) for i, t in odd_texts())
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == want
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)

    some = sorted(set(ids))[1::2]
    alone = read_documents(spark, f"{scratch}/shards", [*some, None, -5]).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in alone) == Counter({k: n for k, n in want.items() if k[0] in some})
    corpus = b"".join(bytes(r.ids) for r in found)
    for begin, end in ((0, start), (7, 8), (start // 3, start // 2), (start - 2, start + 9), (5, 5)):
        pieces = read_token_range(spark, f"{scratch}/shards", begin, end).orderBy("start").collect()
        assert b"".join(bytes(r.ids) for r in pieces) == corpus[4 * begin:4 * end]


def test_grammar_leaves_no_pair_that_pays():
    rng = np.random.default_rng(11)
    phrase = rng.integers(0, 900, 64)
    parts = [rng.integers(0, 900, 6000), *[phrase] * 40, np.zeros(99, int), rng.integers(0, 30, 3000)]
    ids, ends = np.concatenate(parts).astype(np.uint32), np.cumsum([len(x) for x in parts])
    symbols, symbol_ends, rules = compress(ids, ends, 1000)
    assert (decompress(symbols, rules, rule_lengths(rules, 1000), 1000) == ids).all()
    grammar = symbols, rules, rule_lengths(rules, 1000), 1000
    for begin, end in ((0, None), (0, 1), (6001, 6003), (6100, 9000), (len(ids) - 1, len(ids) + 5), (9, 9)):
        assert (decompress_span(*grammar, begin, end) == ids[begin:end]).all()
    uses = Counter()
    for begin, end in zip([0, *symbol_ends], symbol_ends):
        own, last = symbols[begin:end].tolist(), None
        for i, pair in enumerate(zip(own, own[1:])):
            if last != (i - 1, pair):  # pairs in a run of one symbol overlap
                uses[pair] += 1
                last = i, pair
    assert max(uses.values()) < 4


def test_words_are_compressed_once_for_all_their_uses():
    # One word of 64 ids, used 50 times, and one without ids, in documents of ten words and an empty one.
    ids, counts = np.arange(64, dtype=np.uint32), np.array([64, 0])
    codes, ends = np.tile([0, 1], 50), np.array([0, *range(10, 101, 10)])
    symbols, symbol_ends, rules = compress_words(ids, counts, codes, ends, 1000)
    lengths = rule_lengths(rules, 1000)
    assert (decompress(symbols, rules, lengths, 1000) == np.tile(ids, 50)).all()
    assert lengths.max() >= 64 and len(rules) <= 66
    for begin, end in zip([0, *symbol_ends], symbol_ends):
        assert decompress(symbols[begin:end], rules, lengths, 1000).tolist() == (np.tile(ids, 5).tolist() if end else [])


def brute_components(rows, size, percent):
    sets, parent = {}, {}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = set(zip(*(w[k:] for k in range(size)))) if len(w) >= size else {tuple(w)} if w else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_against_all_pairs(spark, odd):
    rng = random.Random(5)
    rows = [x for x in odd_texts() if x[0] is not None]
    for group in range(6):  # groups of copies with more and more edits
        base = words(rng, 150, 3000)
        for copy in range(12):
            text = [w if rng.random() > 0.012 * copy else f"x{rng.random()}" for w in base]
            rows.append((100 + group * 20 + copy, " ".join(text)))
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, 2, 80)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicate_components(odd).count() == len(odd_texts())


def test_repeated_passages_against_all_windows(odd):
    length, seen = 40, Counter()
    texts = [(i, (t or "").encode()) for i, t in odd_texts()]
    for _, text in texts:
        seen.update(text[p:p + length] for p in range(len(text) - length + 1))
    want = Counter()
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = True
        want[i, np.frombuffer(text, np.uint8)[~gone].tobytes()] += 1
    found = remove_repeated_passages(odd, length).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == want
    assert all(r.score == "s" and len((r.text or "").encode()) - len(r.kept) == sum(x.end - x.start for x in r.removed) for r in found)


def test_token_counts_against_the_unigram_tokenizer(odd):
    from tokenizers import Tokenizer, models
    pieces = unigram_pieces()
    least = min(s for _, s in pieces)
    tokenizer = Tokenizer(models.Unigram([("<unk>", least), *pieces, *((f"<0x{b:02X}>", least) for b in range(256))], 0, True))
    want = Counter((i, len(tokenizer.encode(MARK + t.replace(" ", MARK)).ids) if t else 0) for i, t in odd_texts())
    assert Counter((r.doc_id, r.n_tokens) for r in count_tokens(odd, pieces).collect()) == want


def test_statistics_against_plain_python(odd):
    def expected(text):
        w, seen, copies = WORD.findall(text), set(), 0
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        for line in text.split("\n"):
            if WORD.search(line):
                copies += line in seen
                seen.add(line)
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)
    found = text_statistics(odd).select("doc_id", *COUNTS[:5]).collect()
    assert Counter(map(tuple, found)) == Counter((i, *expected(t or "")) for i, t in odd_texts())


def test_rules_find_what_makes_rows_bad(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame({c: rng.integers(0, 30, 900) for c in COUNTS}).assign(n_words=100, word_chars=500)
    table["quality"] = (table.n_symbols < 20).astype(int)
    rules = learn_rules(table)
    assert spark.createDataFrame(table).filter(keeps(rules) != (F.col("quality") == 1)).count() <= 9
    assert learn_rules(table.assign(quality=1)) == []


def test_languages_held_out(spark, odd):
    rng = random.Random(4)
    parts = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["schn", "ung", "ver", "eit"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = spark.createDataFrame([(i, text(lang), lang) for i in range(200) for lang in parts], "doc_id long, text string, lang string")
    model = train_language_model(rows.filter("doc_id < 100"))
    found = identify_languages(rows.filter("doc_id >= 100"), model).join(rows, "doc_id")
    assert found.count() == 400
    for lang in parts:
        fresh = spark.createDataFrame([(i, text(lang)) for i in range(50)], "doc_id long, text string")
        assert identify_languages(fresh, model).filter(F.col("lang_pred") != lang).count() == 0
    none = {r.doc_id for r in identify_languages(odd, model).filter("lang_pred = 'und'").collect()}
    assert none == {1, 2, 3}
    assert identify_languages(odd, train_language_model(rows.filter("false"))).filter("score > 0").count() == 0


def test_edited_benchmark_passages_are_found(spark, odd):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, 20 + i, 5000))) for i in range(30)] + [(98, None), (99, "")]
    docs = []
    for i, item in items[:30]:
        w = item.split()
        w[5], w[12] = "edited", "twice"
        docs.append((i, " ".join(words(rng, 100, 5000) + w + words(rng, 50, 5000))))
        docs.append((1000 + i, " ".join(words(rng, 150, 5000))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(30)}
    texts = dict(docs)
    assert all(texts[r.doc_id].encode()[r.start:r.end].decode().split()[:4] == items[r.item_id][1].split()[:4] for r in found)
    assert find_benchmark_passages(odd, benchmark.filter("false")).count() == 0


def test_benchmark_passages_anywhere_in_a_shared_stretch(spark):
    rng = random.Random(8)
    items, docs = {}, []
    for i in range(20):
        stretch = words(rng, 90, 5000)
        items |= {10 * i + k: stretch[at:at + 40] for k, at in enumerate((0, 10, 30, 50))}  # items overlap
        docs.append((i, " ".join(words(rng, 50, 5000) + stretch + words(rng, 50, 5000))))
    for i in range(20, 40):  # all edits at the start
        items[10 * i] = words(rng, 60, 5000)
        docs.append((i, " ".join(words(rng, 50, 5000) + words(rng, 12, 5000) + items[10 * i][12:] + words(rng, 50, 5000))))
    items[400] = ["five", "words", "are", "an", "item"]  # an edit leaves two words in a row at most
    docs.append((40, "these five words were an item once"))
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(x)) for i, x in items.items()], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i // 10, i) for i in sorted(items)]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a> Site</header>
<nav><ul><li><a href=a>One</a></li></ul></nav><div id="cookie-notice">We use cookies</div><article><h1>Head &amp; more</h1>
<p>First <b>bold</b>er part<br>goes on.</p><p>x</p><script>var a="</p>";</script></article>
<section class="comments"><p>I liked this a lot and write many words about it</p></section><form>Mail</form><footer>&copy; x</footer>"""


def test_main_text(spark):
    want = "Head & more First bolder part goes on. x"
    assert main_text(PAGE, default_tree()) == want
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (3, "v", "<p"), (4, "w", "<p>" * 5000)],
                                  "page_id long, url string, html string")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()] == [
        (1, want, len(want)), (2, "", 0), (3, "", 0), (3, "", 0), (4, "", 0)]


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', "class=has-sidebar", 'id="no-sidebar"', 'class="overflow-hidden"',
                                     'style="overflow:hidden"', 'data-class="menu"'])
def test_wrappers_named_for_their_layout_keep_the_article(wrapper):
    page = f"<div {wrapper}><article><p>The whole story</p></article><div class=sidebar>Other</div></div>"
    assert main_text(page, default_tree()) == "The whole story"


def test_elements_beside_the_article_stay_out():
    page = """<form><article {}>Text<div style="display: none">a</div><div hidden>b</div></article></form>
        <div id="comments" class="comments-area"><article class="comment-body">I liked it</article></div><aside><article>More</article></aside>"""
    assert main_text(page.format('class="overflow-hidden"'), default_tree()) == "Text"
    assert main_text(page.format("hidden"), default_tree()) == ""


@pytest.mark.parametrize("tag", ['<svg class="i" />', "<svg/>", "<object data='x'/>", "<button>", "<select name=a>", "<title-bar>",
                                 "<button-group>", "<object-list a=b>", '<script src="x"/>', "<script src=/x/>var a</script>"])
def test_skipped_elements_end(tag):
    assert main_text(f"<article>One {tag}<p>two</p><button>no</button> three</article>", default_tree()) == "One two three"


def test_formulas_are_text():
    assert main_text("<article>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</article>", default_tree()) == "As x=2 holds"


def test_stages_keep_one_of_repeated_rows(spark, scratch):
    rng = random.Random(10)
    a, b, c, d, item = (" ".join(words(rng, 150, 5000)) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d), (None, item), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeats, corpus_pipeline.drop_leaks):
        docs = stage(spark, docs, scratch).cache()
    assert Counter(map(tuple, docs.collect())) == Counter([(1, a), (None, b), (3, c), (3, d), (None, None)])


def test_empty_tables(odd, definition):
    none = odd.filter("doc_id = -1")
    for result in (pack_pieces(token_pieces(none, definition)), near_duplicate_components(none), remove_repeated_passages(none),
                   text_statistics(none), count_tokens(none, unigram_pieces())):
        assert result.count() == 0


@pytest.mark.parametrize("inside, want", [
    ('<p class="notice">Subscribers read more<br>every single day</p>', ""),
    ('<div class="share-buttons"><a href="x">Share</a> <a href="y">Send</a></div>', ""),
    ('<ul><li class="ad">Buy this<li>One<li>Two</ul>', " One Two"),
    ('<section class="search-engine-history"><h2>Beginnings</h2><p>The first engine was built in a laboratory long ago.</p></section>',
     " Beginnings The first engine was built in a laboratory long ago."),
])
def test_names_inside_an_article(inside, want):
    page = f"<article><p>The story begins with these words.</p>{inside}<p>It goes on after that.</p></article>"
    assert main_text(page, default_tree()) == f"The story begins with these words.{want} It goes on after that."


def test_reader_comments_marked_up_as_articles_stay_out():
    page = """<article class="post comments-open"><p>The story begins with these words.</p></article>
        <div class="comment-list"><article class="comment-body"><p>I liked it very much, thank you</p></article></div>"""
    assert main_text(page, default_tree()) == "The story begins with these words."


@pytest.mark.parametrize("tag", ["<div>", "<li>", "</div><section>", "<button>"])
def test_time_grows_with_the_page_only(tag):
    started = time.process_time()
    main_text(f"{tag}word " * 100_000, default_tree())
    assert time.process_time() - started < 20


@pytest.mark.parametrize("size", [10, 40, 100, 200, 400])
def test_edited_items_of_every_length_are_found(spark, size):
    rng = random.Random(size)
    items = [words(rng, size, 2000) for _ in range(60)]
    texts = []
    for item in items:
        edited = list(item)
        for at in sorted(rng.sample(range(size), size // 5), reverse=True):
            edited[at:at + 1] = rng.choice([["new"], ["new", edited[at]], []])
        texts.append(" ".join(words(rng, 50, 2000) + edited + words(rng, rng.randrange(90), 2000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert all(r.doc_id == r.item_id and r.edits <= size // 5 for r in found)
    assert len(found) >= 0.95 * len(items)
