"""License notices, ranked search and aligned tokens against plain versions, with odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomseq.llm import lexical_search, license_rules, license_scan, queries, token_alignment
from loomseq.tables import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, score double, n_words string, id string")


@pytest.fixture(scope="module")
def odd_texts():
    """Texts made up for the test: ties, repeated rows, other scripts, one long text."""
    pick = random.Random(3)
    some = ["the", "The", "of", "apache", "license", "mit", "MIT", "cc", "by", "nc", "é", "École", "x2", "漢字", "gnu", "general", "public", "4.0"]
    texts = [None, "", " ", "...", "cc by", "MIT LICENSE mit license", "cc-by cc.by\ncc  by", "x▁y", "<s> </s> <|endoftext|>\x00"]
    texts += [pick.choice([" ", "-", ", ", "\n"]).join(pick.choices(some, k=pick.choice([1, 3, 20, 200]))) for _ in range(300)]
    texts += [" ".join(pick.choices(some, k=30_000))] + texts[9:15]
    return [(i if i != 7 else None, t, 0.5, "taken", "taken") for i, t in enumerate(texts)]


# ----------------------------------------------------------------- licenses

@pytest.mark.parametrize("text, label, kind", [
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0", "grant"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3.0", "grant"),
    ("Released under the MIT License.", "mit", "grant"),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl-2.1", "identifier"),
    ("the two-clause BSD license", "bsd-2-clause", "name"),
    ("see the Mozilla Public License Version 1.1 for details", "mpl-1.1", "name"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit", "text"),
])
def test_notices_have_one_detection(text, label, kind):
    found = license_scan.scan(text.encode(), ())["detections"]
    assert [(d["label"], d["kind"]) for d in found] == [(label, kind)]


def test_every_rule_needs_only_words_that_it_matches():
    """A rule whose key words aren't all in its pattern could never fire where it should."""
    for rule in license_scan.all_rules():
        for word in rule.words:
            assert word in rule.pattern.pattern, (rule.label, word)


def test_contained_spans_go():
    name = list(license_rules.KINDS).index("name")
    spans = [(0, 5, name, "a"), (1, 3, name, "b"), (1, 4, 0, "c"), (4, 6, name, "d"), (0, 5, name, "e"), (0, 9, name, "f")]
    slow = [s for s in spans if not any(o != s and o[0] <= s[0] and o[1] >= s[1] and o[2] <= s[2] and ((o[0], o[1]) != (s[0], s[1]) or o[2:] < s[2:])
                                        for o in spans)]
    assert license_scan.outermost(spans) == sorted(slow) == [(0, 9, name, "f"), (1, 4, 0, "c")]


def test_phrases_stand_where_their_words_do(spark, odd_texts):
    found = license_scan.find_licenses(documents(spark, odd_texts)).select("text", "n_words", "places.start", "places.label", "id").collect()
    assert len(found) == len(odd_texts)
    for r in found:
        have, want = words(r.text), []
        for phrase, label in license_scan.PHRASES.items():
            p = phrase.split()
            want += [(i, label) for i in range(len(have)) if have[i:i + len(p)] == p]
        assert (r.n_words, list(zip(r.start, r.label)), r.id) == (len(have), sorted(want), "taken")


def test_no_documents_no_licenses(spark):
    assert license_scan.find_licenses(documents(spark, [])).count() == 0


def test_licensed_documents(spark, sf0001):
    rows = queries.licensed_documents(spark, sf0001).collect()
    assert len(rows) == table(spark, sf0001, "documents").count()
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.first_word is None) == (r.n_base == 0) and (r.score > 0) == (r.labels != "")


# ----------------------------------------------------------------- search

def ranked(texts, items, k):
    """(item, rank, id, score), all documents scored one by one."""
    docs = [(i, Counter(words(t))) for i, t, *_ in texts if words(t)]
    sizes = [sum(c.values()) for _, c in docs]
    n, total, df = len(docs), sum(sizes), Counter(w for _, c in docs for w in c)
    out = []
    for item, text in items.items():
        scores = []
        for (i, c), size in zip(docs, sizes):
            m = 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(words(text)) if w in c)
            scores += [(-score, i is None, i or 0, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_documents, span, query_bytes", [(1 << 14, 2048, 1 << 20), (40, 8, 10)])
def test_search_equals_scoring_every_document(spark, odd_texts, monkeypatch, block_documents, span, query_bytes):
    """Also with small blocks and ranges, of which many are passed over, and queries taken one by one."""
    asked = [(1, "the MIT license"), (2, "École 漢字, x2 x2"), (3, None), (4, "nowhere"), (5, "gnu"), (5, "general apache"), (None, "cc by")]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "RANGE", span)
    for k in (3, 500):
        places = lexical_search.search(documents(spark, odd_texts).repartition(3), spark.createDataFrame(asked, "item_id long, text string"), k)
        got = sorted(map(tuple, places.collect()), key=str)
        assert got == ranked(odd_texts, {1: asked[0][1], 2: asked[1][1], 3: None, 4: "nowhere", 5: "general apache gnu", None: "cc by"}, k)

    def block_of(texts, vocabulary):
        hits = [np.array([vocabulary[w] for w in words(t) if w in vocabulary], np.int64) for _, t, *_ in texts]
        return lexical_search.index_block([i for i, *_ in texts], [len(words(t)) for _, t, *_ in texts], hits, len(vocabulary))

    texts = [t for t in odd_texts if words(t[1]) and t[0] is not None]
    vocabulary = {w: i for i, w in enumerate(sorted({"the", "mit", "license", "gnu", "École".translate(LOWER)}))}
    df = sum(np.array([w in words(t) for w in vocabulary]) for _, t, *_ in texts)
    weight = np.floor(1000 * np.log((2 * len(texts) + 2) / (2 * df + 1))).astype(np.int64)
    best = lexical_search.Best(7)
    for start in range(0, len(texts), block_documents):
        row = block_of(texts[start:start + block_documents], vocabulary)
        lists = [c[0].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in row.columns]
        lexical_search.Block(*lists, weight, len(texts), sum(len(words(t)) for _, t, *_ in texts)).search(np.arange(len(vocabulary)), best)
    want = ranked(texts, {0: " ".join(vocabulary)}, 7)
    assert sorted(zip(-best.scores, best.ids)) == sorted((-s, i) for _, _, i, s in want)


def test_search_without_documents_or_queries(spark, odd_texts):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(documents(spark, []), items).count() == 0
    found = lexical_search.search(documents(spark, odd_texts), items.limit(0))
    assert found.columns == ["item_id", "rank", "id", "score"] and found.count() == 0


# ----------------------------------------------------------------- tokens

def test_alignment_equals_walking_through_the_tokens(spark, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    ranks, model = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(ranks, "rb") as a, open(model, "rb") as b:
        lengths = token_alignment.Tokenizers(a.read(), b.read())
    info, links = [], []
    for i, text, *_ in odd_texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text and "▁" not in text else ([], [])
        end_a, end_b, groups, group = lengths.a_length[a].cumsum(), lengths.b_length[b].cumsum(), [], ([], [])
        common = set(end_a) & set(end_b)
        for end, side, token in sorted([(e, 0, t) for e, t in zip(end_a, a)] + [(e, 1, t) for e, t in zip(end_b, b)], key=lambda x: x[:2]):
            group[side].append(token)
            if side and end in common:
                groups, group = groups + [group], ([], [])
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        info.append((i, len(a), len(b), len(groups), len(groups), hashlib.sha256(line.encode()).hexdigest() if line else ""))
        links.append([(x[-1], y[-1]) for x, y in groups])
    count = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(*row[:5], sum(count[p] == most[p[1]] for p in found), sum(count[p] for p in found), row[5]) for row, found in zip(info, links)]
    got = token_alignment.align_documents(documents(spark, odd_texts).repartition(3), ranks, model)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert token_alignment.align_documents(documents(spark, []), ranks, model).count() == 0


def test_pairs_have_their_documents_and_links(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = spark.createDataFrame([(1, "that that that"), (2, "that"), (3, "of")], "id long, text string").repartition(2)
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        pairs = token_alignment.pair_table(token_alignment.write_alignment(texts, a.read(), b.read()))
    assert sorted(map(tuple, pairs.select("documents", "links", "best").collect())) == [(1, 1, True), (2, 4, True)]


def test_bitmaps_hold_their_places():
    for places in ([], [0], [5, 9, 16383], range(0, 16384, 3), range(100)):
        packed = token_alignment.pack(np.array(places, np.int64))
        assert list(token_alignment.unpack(packed)) == list(places) and len(packed) <= 2050


def test_ranked_and_aligned_queries(spark, sf0001):
    docs = table(spark, sf0001, "documents").count()
    assert queries.aligned_tokens(spark, sf0001).count() == docs
    found = queries.ranked_documents(spark, sf0001)
    assert found.groupBy("item_id").agg(F.max("rank").alias("n")).agg(F.max("n")).first()[0] == min(50, docs)
