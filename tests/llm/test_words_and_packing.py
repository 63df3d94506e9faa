"""Spelling variants, phrase collocations and sequence packing against brute force, on small made-up tables."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest

from fluxguard.llm import collocations, packing, spelling

DOCS = "doc_id long, text string, lang string, word string, n long, p long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, many of them one letter apart, with fixed phrases, odd rows and a long text."""
    rng = random.Random(5)
    stems = ["".join(rng.choice("aeinrst") for _ in range(rng.randrange(6, 11))) for _ in range(60)]
    words = stems + [w[:3] + rng.choice("aeiéÿ÷") + w[4:] for w in stems] + [w[:-1] for w in stems] + ["of", "the", "a"]
    weights = [1 + 400 // (1 + k) for k in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, weights, k=n)).replace(" of ", ". Of ", n // 30)
    out = [(i, text(rng.randrange(1, 200)), rng.choice(["en", "fr", None])) for i in range(150)]
    out += [(200 + i, f"{text(5)}, a fixed phrase here; {text(3)}\tred\tdeer", "en") for i in range(60)]
    return out + [(300, None, "en"), (301, "", None), (302, " .,\n ", "fr"), (303, text(9000), "en"), (303, text(20), "en"), (304, "x" * 5000, "de"),
                  (305, "same words " * 40, "de"), (305, "same words " * 40, "de"), (306, "tab\tand  spaces \n\n end ", "und")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, t, lang in rows], DOCS)


@pytest.mark.parametrize("cell", [100_000, 20])
def test_spelling_variants(docs, rows, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 8)
    count = collections.Counter()
    for i, t, _ in rows:
        for run in map(lower, re.findall("[A-Za-zÀ-ÿ]+", t or "")):
            h = zlib.crc32(f"{i}:{run}".encode())
            count[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    count = {w: n for w, n in count.items() if n > 1 and len(w) >= 7}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    forms, want = {}, []
    for w, n in count.items():
        found = [v for v in count if near(v, w)]
        best = min(found, key=lambda v: (-count[v], v), default=None)
        forms[w] = (best if best and count[best] >= 10 * n else None), len(found)
    for w, (form, found) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        want.append((w, form, root, count[w], found, count[form] if form else None))
    assert sum(r[1] is not None for r in want) > 10
    got = spelling.group_variants(spelling.count_words(docs, slip=31)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def best_phrases(rows, limit, least):
    counts = collections.defaultdict(collections.Counter)
    for _, t, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(t)):
            w = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        kept = []
        for p in phrases.keys() - inside:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        out += [(lang, k + 1, p.decode(), -a, left, right, total, -s) for k, (s, a, p, left, right) in enumerate(sorted(kept)[:limit])]
    return sorted(out)


@pytest.mark.parametrize("limit", [2000, 5])
def test_collocations(docs, rows, limit):
    # With a limit of five, later thresholds are needed: most of the first pairs lie inside the fixed phrase.
    want = best_phrases(rows, limit, 10)
    assert any(len(r[2].split()) == 4 for r in want)
    got = collocations.collocations(docs, limit=limit, least=10)
    assert sorted(map(tuple, got.collect())) == want


def test_part_of_a_phrase_too_weak_to_be_scored(spark):
    # Made-up texts. Frequent words keep "the warden" and "warden of" out of the frontier, but "warden of keep" is still only a part.
    rows = [(k, "the warden of keep. the. of. " + "the. of. " * 30, "en") for k in range(30)]
    rows += [(100 + k, "pa pb. qa qb. ra rb. sa sb. ta tb. ua ub. va vb. wa wb", "en") for k in range(20)]
    want = best_phrases(rows, 2, 10)
    got = collocations.collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string"), limit=2, least=10)
    assert [r[2] for r in want] == ["pa pb", "qa qb"] and sorted(map(tuple, got.collect())) == want


def test_scores_beyond_64_bits(spark):
    shorter = spark.createDataFrame([(1, 9 * 10 ** 17, "en", "a"), (2, 8 * 10 ** 17, "en", "b")], "p long, n long, lang string, text string")
    shorter = shorter.selectExpr("*", "array(n) as lefts", "array(n) as rights")
    pair = spark.createDataFrame([(3, 1, 2, 7 * 10 ** 17)], "p long, head long, tail long, n long")
    assert collocations._scored(pair, shorter, 2).first().score == 2_000_000 * 7 // 17


def test_packing(docs, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, capacity = Tokenizer.from_str(definition), 256
    packed = packing.pack(docs, definition, capacity=capacity)
    got = packed.withColumn("crc", packing.ids_checksum("ids")).collect()
    sequences, texts = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, r.ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / capacity + 1
    want = collections.Counter()
    for i, t, _ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % capacity + 1
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        want.update((i, k, a, tuple(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)))
    assert collections.Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in got) == want


def test_plan_fills_best_fitting_sequences():
    plan = packing.plan_sequences({7: 2, 3: 3, 2: 1, 1: 5}, 10)
    free = collections.Counter()
    for length, _, many, first, _ in plan.tolist():
        for k in range(many):
            free[first + k] += length
    assert sorted(free.values()) == [10, 10, 10] and sum(free.values()) == 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
    assert collocations.collocations(docs).count() == 0
    if "TOKENIZER_DIR" in os.environ:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
            assert packing.pack(docs, f.read()).count() == 0
