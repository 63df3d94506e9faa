"""Text operators against brute force, exact round trips and held-out rows, on small made-up tables."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import types as T

from fluxguard.llm import (curve_search, html_text, jaccard_join, language_id, line_quality, piece_lattice, positional_index,
                           repeated_strings, url_rules, warc_zst)

DOCS = "doc_id long, text string, _text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, null, empty, one word, repeated rows, a long text."""
    rng = random.Random(1)
    passage, base = words(rng, 60), words(rng, 200).split()
    out = [(i, words(rng, rng.randrange(1, 120))) for i in range(40)]
    out += [(100 + i, words(rng, 30) + " " + passage + "\n" + words(rng, 30)) for i in range(25)]
    for i in range(40):
        near = list(base)
        for _ in range(i % 7):
            near[rng.randrange(len(near))] = f"é{rng.randrange(99)}"
        out.append((200 + i, " ".join(near)))
    out += [(300, None), (301, ""), (302, " \n\t "), (303, "One"), (304, "one"), (305, "a b c d e"), (305, "a b c d e"), (None, "nobody"),
            (306, "ab" * 300), (307, words(rng, 6000)), (308, passage), (309, passage + "é")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The third column is one whose name an operator might use itself.
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)


def same(got, want):
    assert sorted(tuple(map(str, r)) for r in got) == sorted(tuple(map(str, r)) for r in want)


def test_repeated_strings(docs, rows):
    width, seen = 200, collections.Counter()
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, b in texts:
        seen.update(b[k:k + width] for k in range(len(b) - width + 1))
    want = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - width + 1):
            if seen[b[k:k + width]] > 1:
                gone[k:k + width] = b"\1" * width
        runs = len(re.findall(b"\1+", bytes(gone)))
        want.append((i, len(b), sum(gone), runs, hashlib.sha256(bytes(x for x, g in zip(b, gone, strict=True) if not g)).hexdigest()))
    assert sum(w[2] for w in want) > 1000
    same(repeated_strings.remove_repeats(docs, ["doc_id"]).collect(), want)


@pytest.mark.parametrize("short_column", [12, 2])
def test_near_duplicates(docs, rows, short_column):
    rows = [r for r in rows if r[0] is not None]
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least: dict[int, int] = {}
    for k, (i, _) in enumerate(rows):
        least[find(k)] = min(i, least.get(find(k), i))
    want = [(i, len(sets[k]), least[find(k)]) for k, (i, _) in enumerate(rows)]
    same(jaccard_join.near_duplicates(docs.where("doc_id is not null"), short_column=short_column).collect(), want)


def test_large_group_of_near_copies(spark, monkeypatch):
    """2,000 made-up near copies, some linked only to a few others; small blocks leave pairs for the last comparison."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 50)
    rng = random.Random(3)
    base, texts = [f"w{k}" for k in range(60)], []
    for k in range(2000):
        near = list(base)
        for _ in range(rng.randrange(6)):
            near[rng.randrange(60)] = f"x{rng.randrange(9)}"
        texts.append(" ".join(near))
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)})
    number = {g: k for k, g in enumerate(sorted(set().union(*sets)))}
    rows = np.zeros((len(sets), len(number)), np.float32)
    for k, s in enumerate(sets):
        rows[k, [number[g] for g in s]] = 1
    both, size = rows @ rows.T, rows.sum(axis=1)
    linked = 100 * both >= 75 * (size[:, None] + size - both)
    least = np.arange(len(sets))
    while not (least == (now := np.where(linked, least, len(sets)).min(axis=1))).all():
        least = now
    assert len(set(least.tolist())) > 20
    got = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(least.tolist()))


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[45][1]), (2, "one"), (3, None), (4, "..."), (5, "A, b; C d e"), (None, "nobody"), (1, rows[45][1])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 12)) if w and i else ():
            windows[tuple(w[k:k + 13])].add(str(i))
    want = []
    for i, t in rows:
        w, hit, found = split(t), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if (names := windows.get(tuple(w[k:k + n]))):
                    hit.update(range(k, k + n))
                    found |= names
        want.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    got = positional_index.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).drop("items")
    assert sum(w[5] for w in want) > 20
    same(got.collect(), want)


def test_large_benchmark_is_searched_in_passes(spark, monkeypatch):
    texts = [" ".join(f"{name}{k}" for k in range(6000)) for name in "abc"]
    items = spark.createDataFrame([*enumerate(texts), (3, "two words"), (4, "...")], "item_id long, text string")
    docs = spark.createDataFrame([(k, t[-300:]) for k, t in enumerate(texts)] + [(3, "two words"), (4, None)], "doc_id long, text string")
    once = positional_index.find_contamination(docs, items, ["doc_id"]).collect()
    monkeypatch.setattr(positional_index, "PHRASE_WORDS", 1)
    assert len(list(positional_index.phrases_of(items, "item_id", "text", 13))) >= 3
    same(positional_index.find_contamination(docs, items, ["doc_id"]).drop("items").collect(), [tuple(r)[:4] + tuple(r)[5:] for r in once])
    assert {r.doc_id: r["items"] for r in once} == {0: ["0"], 1: ["1"], 2: ["2"], 3: ["3"], 4: []}


def test_proximity_allows_words_between(spark):
    docs = spark.createDataFrame([(1, "red x green blue"), (2, "red x x x green blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    found = positional_index.find_contamination(docs, items, ["doc_id"], slop=1).where("n_items > 0")
    assert [r.doc_id for r in found.collect()] == [1]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.example.org", "/", "allow"), (None, "/", "block")]
    urls = [None, "", "x", "http://", "a://B.EXAMPLE.org/es/?q", "a://a.example.org/es/1", "a://org/es", "a://notexample.org/es/", "a://org?x/", "a://example.org/en/12#a"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    want = []
    for i, u in enumerate(urls):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        want.append((i, host, path, best[3], best[2]))
    same(url_rules.apply_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ["page_id"]).collect(), want)


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = curve_search.hilbert(grid, bits=3)
    path = grid[np.argsort(place)]
    assert len(set(place.tolist())) == 512 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = {i: centres[i % 20] + 0.4 * rng.normal(size=16) for i in range(1500)}
    vectors |= {i: vectors[0] for i in range(1500, 1540)}
    made = [(i, v.tolist()) for i, v in vectors.items()] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in curve_search.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    ids, all_rows = np.array(list(vectors)), np.array(list(vectors.values()))
    unit = all_rows / np.linalg.norm(all_rows, axis=1, keepdims=True)
    hits = total = 0
    for q in ids[ids % 50 == 0]:
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        best = ids[np.lexsort((ids, -near))[:5]].tolist()
        hits, total = hits + len(set(best) & set(got[q])), total + 5
    assert set(got) == set(ids[ids % 50 == 0].tolist()) and hits >= 0.9 * total
    assert got[0] == [1500, 1501, 1502, 1503, 1504]


def test_main_text(spark):
    rng = random.Random(3)
    made = [f"<title>t</title><script>var t='</p>';</script><nav><ul><li>home<li>{words(rng, 2)}</ul></nav><div class=ad>{words(rng, 6)}</div>"
            f"<article><h1>Head &amp; {k}</h1><p>{words(rng, 40)}<br>so<b>me</b>\n  more</article><footer>&copy; {words(rng, 4)}</footer>" for k in range(120)]
    pages = spark.createDataFrame([(k, "u", p) for k, p in enumerate(made)] + [(900, None, None), (901, "u", ""), (902, "u", "<" * 5000)], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.main_texts(pages, html_text.fit(pages), ["page_id"]).collect()}
    for k, page in enumerate(made):
        inside = re.search(r"<p>(.*?)<br>", page)[1]
        assert got[k].text == f"Head & {k} {inside} some more" and got[k].n_chars == len(got[k].text)
    assert got[900].text == got[901].text == ""


@pytest.mark.parametrize("before", ["<svg-icon></svg-icon>", "<title-bar>", "<style-guide></style-guide>", "<svg/>", '<svg width="1" />', "<math/>", "<svg><title>x</title></svg>"])
def test_text_after_unread_elements(before):
    assert [t for t, _ in html_text.leaf_blocks(f"{before}<article><p>One</p><svg><path/></svg><p>Two</p></article>")] == ["One", "Two"]


def test_long_and_unclosed_attribute_values():
    # Made-up attribute values that hold markup.
    long = "<p>no > text</p></article>" * 4000
    texts = lambda page: [t for t, _ in html_text.leaf_blocks(page)]
    assert texts(f"<article><div data-a=\"{long}\" data-b = '{long}'>One</div><svg data-a=\"{long}\"/><p>Two</p></article>") == ["One", "Two"]
    assert texts("<p title=it's>One</p><p class=\"a\"\">Two</p><p title='x>Three</p>") == ["One", "Two", "Three"]
    start = time.process_time()
    for part in ('<a b=">" ', "<a b='\">", '<a b="', "<a ", "<svg a='>' "):
        html_text.leaf_blocks(part * 100_000)
    assert time.process_time() - start < 20


@pytest.mark.parametrize("outside", ['<body class="no-sidebar comments-open">%s', '<div id="page" class="menu-closed">%s</div>', "<form>%s</form>",
                                     '<main class="no-sidebar"><div class="with-sidebar">%s</div></main>', '<div class="has-sidebar"><main>%s</main></div>'])
def test_names_around_an_article_say_nothing_of_it(spark, outside):
    rng = random.Random(4)
    told = [words(rng, 40) for _ in range(90)]
    made = [(outside if k % 3 else "%s") % f"<nav>{words(rng, 3)}</nav><article><p>{t}</p><div class=ad>{words(rng, 6)}</div></article>"
            f"<div class=related><article><p>{words(rng, 5)}</p></article></div>" for k, t in enumerate(told)]
    for page, text in zip(made, told, strict=True):
        assert [t for t, e in html_text.leaf_blocks(page) if e.article and not e.aside] == [text]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.main_texts(pages, html_text.fit(pages), ["page_id"]).collect()} == dict(enumerate(told))


def test_archives(spark):
    long = "<p>é</p>" * 40
    made = [(3, "u", long), (1, "a\r\nWARC-Type: x", long), (2, None, "short"), (4, "u", "short"), (None, "u", long), (5, "u", None), (1, "u", long)]
    got = warc_zst.archive(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    want = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if h == long and i != 1 else "response",
             1 if h == long and i != 1 else None) for i, _, h in made]
    same([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], want)
    record = warc_zst.encode_record({"page_id": 1, "url": "u", "payload": b"abc", "size": 3, "digest": hashlib.sha256(b"abc").hexdigest(), "refers_to": None}, "2025-01-01T00:00:00Z")
    assert warc_zst.decode_record(record)[1] == b"abc"
    for damaged in (record[:-1], record.replace(b"abc", b"abd"), record[8:], record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(warc_zst.DamagedArchive):
            warc_zst.decode_record(damaged)


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_model(model, tmp_path_factory):
    """The same pieces as a unigram model with made-up scores."""
    from sentencepiece import sentencepiece_model_pb2

    unigram = sentencepiece_model_pb2.ModelProto()
    with open(model, "rb") as file:
        unigram.ParseFromString(file.read())
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    for k, p in enumerate(unigram.pieces):
        if p.type == p.NORMAL:
            p.score = -5 - (k * 7919 % 32003) / 3201
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(unigram.SerializeToString())
    return str(path)


def test_pieces_equal_the_library(spark, docs, rows, model, unigram_model):
    import sentencepiece

    more = [(1, "Hello  wörld\nthe tab\tx 12 ", ""), (2, "日本語。x_y² “q”,a1", ""), (3, "   ", ""), (4, "un▁der", "")]
    made = docs.union(spark.createDataFrame(more, DOCS))
    for path in (model, unigram_model):
        library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), piece_lattice.load_vocabulary(path)
        found = piece_lattice.decode(piece_lattice.encode(made, vocabulary), vocabulary).collect()
        assert len(found) == len(rows) + len(more) and all(r.decoded == (r.text or "") for r in found)
        differ = [r.text for r in found if r.ids != library.encode(r.text or "") and "▁" not in (r.text or "")]
        # Paths with equal sums are a matter of rounding.
        assert not differ if path == model else len(differ) <= 3


def test_long_chunks_are_encoded_whole(spark, model, unigram_model):
    import sentencepiece

    rng = random.Random(8)
    # Made-up texts without a place to cut: mixed letters, Chinese characters with line breaks, one letter.
    texts = ["".join(rng.choices("etaoinshrdluETAOIN", k=10_000)), "".join(rng.choices("的一是不了在人有我他这中大来上国個們。，\n", k=9_000)), "a" * 5_001, "short one"]
    made = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=model), piece_lattice.load_vocabulary(model)
    assert all(r.ids == library.encode(r.text) for r in piece_lattice.encode(made, vocabulary).collect())
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=unigram_model), piece_lattice.load_vocabulary(unigram_model)
    unknown = min(s for s, n in zip(vocabulary.scores, vocabulary.normal, strict=True) if n) - 10

    def total(ids):
        # A character without a piece counts once, at its first byte.
        return sum(vocabulary.scores[i] if vocabulary.normal[i] else unknown * ((i - vocabulary.first_byte) & 0xC0 != 0x80) for i in ids)

    # The library adds scores in single precision, so its path through a long text may be slightly worse.
    for r in piece_lattice.decode(piece_lattice.encode(made, vocabulary), vocabulary).collect():
        assert r.decoded == r.text and total(r.ids) >= total(library.encode(r.text)) - 1e-6


def test_language_and_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    sounds = {"aa": "ka to mi ne ru so".split(), "bb": "sch ung ein ver lich tz".split()}
    speak = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=rng.randrange(1, 4))) for _ in range(n))
    made = []
    for i in range(900):
        lang, good = ("aa", "bb")[i % 2], i % 3 > 0
        text = "\n".join(speak(lang, 12) + "." if good else " | ".join(speak(lang, 8).upper().split()) for _ in range(rng.randrange(1, 9)))
        made.append((i, text, lang, int(good)))
    odd = [(2000, None, "aa", 1), (2001, "", "aa", 0), (2002, "12 34 !!", None, None), (None, "katomi", "aa", 1)]
    table = spark.createDataFrame(made + odd, "doc_id long, text string, lang string, quality int")
    said = {r.doc_id: r for r in language_id.identify(table, language_id.fit(table)).collect()}
    assert all(said[i].lang_pred == lang and not said[i].rejected for i, _, lang, _ in made)
    assert all(said[i].lang_pred == "und" and said[i].rejected for i in (2000, 2001, 2002))
    scored = {r.doc_id: r for r in line_quality.judge(table, line_quality.fit(table, table), ["doc_id"]).collect()}
    assert np.mean([scored[i].predicted == q for i, _, _, q in made]) > 0.97 and all(0 <= r.score <= 1 for r in scored.values())


def test_training_takes_little_more_memory_than_its_texts():
    # Made-up long texts in two languages.
    texts = [word * 10_000 for word in ("katomi ", "schung ")] * 100
    tracemalloc.start()
    model = language_id.train(texts, ["aa", "bb"] * 100, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.languages == ["aa", "bb"] and peak < 4 * sum(map(len, texts))


def test_unlearned_related_languages_are_rejected(spark):
    # Made-up languages; the third shares a third of its syllables with the first.
    rng = random.Random(9)
    sounds = {"aa": "ka to mi ne ru so".split(), "bb": "sch ung ein ver lich tz".split(), "cc": "ka to gu pe di fo".split()}
    speak = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(30, 200)))
    model = language_id.train([speak(("aa", "bb")[i % 2]) for i in range(800)] + ["ka"], [("aa", "bb")[i % 2] for i in range(800)] + ["aa"])
    table = spark.createDataFrame([(i, speak(("aa", "bb", "cc")[i % 3])) for i in range(600)] + [(600, "tomine 12 345 678 901 234 567"), (601, "kato")], "doc_id long, text string")
    rejected = {r.doc_id: r.rejected for r in language_id.identify(table, model).collect()}
    assert sum(rejected[i] for i in range(2, 600, 3)) > 190 and not any(rejected[i] for i in rejected if i % 3 < 2 or i >= 600)


def test_empty_tables(spark, docs, model):
    none = docs.where("1 = 0")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labelled = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    vocabulary = piece_lattice.load_vocabulary(model)
    for empty in (repeated_strings.remove_repeats(none, ["doc_id"]), jaccard_join.near_duplicates(none), positional_index.find_contamination(none, items, ["doc_id"]),
                  url_rules.apply_rules(pages, rules, ["page_id"]), curve_search.nearest(vectors, vectors), html_text.main_texts(pages, html_text.fit(pages), ["page_id"]),
                  warc_zst.archive(pages), piece_lattice.encode(none, vocabulary), language_id.identify(labelled, language_id.fit(labelled)),
                  line_quality.judge(labelled, line_quality.fit(labelled, labelled), ["doc_id"])):
        assert empty.count() == 0


def test_rules_without_a_path_fit_whole_labels(spark):
    pages = spark.createDataFrame([("http://organic/x",), ("http://a.org",), ("http://org/y",), ("http://a.org//z",)], "url string")
    rules = spark.createDataFrame([("org", "", "block"), ("a.org", "//", "allow")], "host string, path string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.apply_rules(pages, rules, ["url"]).collect()}
    assert got == {"http://organic/x": (None, "allow"), "http://a.org": ("org", "block"), "http://org/y": ("org", "block"), "http://a.org//z": ("a.org//", "allow")}


def test_kept_columns_may_have_any_name(spark):
    names = ["_text", "_key", "text", "host", "score", "n_bytes", "n_words", "url"]
    docs = spark.createDataFrame([("a", "b", "some words", "c", "d", "e", "f", "http://x.org/")] * 2 + [(None,) * 8], ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([("i", "some words")], "item_id string, text string")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    found = {"score": line_quality.judge(docs, None, names), "n_bytes": repeated_strings.remove_repeats(docs, names),
             "n_words": positional_index.find_contamination(docs, benchmark, names), "host": url_rules.apply_rules(docs, rules, names)}
    for finding, df in found.items():
        rows = df.collect()
        assert len(rows) == 3 and sorted(df.columns) == sorted(set(df.columns)) and df.schema[finding].dataType == {
            "score": T.DoubleType(), "host": T.StringType()}.get(finding, T.LongType())
        assert sorted(str(r._key) for r in rows) == ["None", "b", "b"]
    assert sorted(r.host for r in found["host"].collect()) == ["", "x.org", "x.org"]
