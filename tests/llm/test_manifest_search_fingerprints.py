"""Merkle manifests, ranked search and piecewise fingerprints against plain-Python versions, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tierflow.llm import lexical_search, merkle, piecewise

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, score string"


@pytest.fixture(scope="module")
def rows():
    # made-up rows: null fields, ids and texts, an id that repeats, equal rows, and a very long text
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices(["ba", "Ko", "né", "x,"], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, prose(rng.randint(1, 60)), rng.choice(["aa", "bb", "bb", None]), "s", i, i, "x") for i in range(75)]
    rows += [(75, None, "cc", None, None, None, None), (None, "", "aa", "s", 1, 1, None), (None, prose(9), "aa", "s", 1, 1, None),
             (76, prose(40_000), "aa", "s", 5, 1, "y"), (7, "twice", "bb", "s", 5, 1, "y"), (77, "same", "bb", None, 1, 1, ""), (77, "same", "bb", None, 1, 1, "")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf_of(row):
    return digest("".join(field(row[i]) for i in (0, 3, 2, 4, 1)))


def climb(nodes):
    """The top hash over ``nodes``, and for each node the siblings on its way."""
    ways, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            ways[i] += "".join(nodes[j] for j in range(place // 2 * 2, min(len(nodes), place // 2 * 2 + 2)) if j != place)
        nodes, at = [digest("".join(nodes[i: i + 2])) for i in range(0, len(nodes), 2)], [place // 2 for place in at]
    return nodes[0], ways


@pytest.mark.parametrize("more", [0, 700])  # 700: more leaves of one language than a stored row spans
def test_manifest_against_plain_hashing(spark, rows, more):
    rows = rows + [(1000 + i, f"text {i}", "bb", "s", i, i, "x") for i in range(more)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    order = sorted(rows, key=lambda r: (r[2] is not None, r[2] or "", r[0] is None, r[0] or 0, leaf_of(r)))
    trees = [[leaf_of(r) for r in group] for _, group in groupby(order, key=lambda r: r[2])]
    subroots = [climb(t)[0] for t in trees]
    root, tops = climb(subroots)
    want = sorted((leaf, subroot, root, way + top) for t, subroot, top in zip(trees, subroots, tops) for leaf, way in zip(t, climb(t)[1]))
    manifest = merkle.build_manifest(docs)
    got = merkle.verify(docs.drop("node").repartition(2), manifest).collect()
    assert sorted(tuple(bytes(x).hex() for x in r[1:5]) for r in got) == want
    assert all(r.verified and bytes(r.folded_root).hex() == root for r in got)


def test_manifest_finds_changed_added_and_lost_rows(spark, docs):
    manifest = merkle.build_manifest(docs)
    changed = docs.where("doc_id <> 3 or doc_id is null").selectExpr(
        "doc_id", "if(doc_id = 5, text || ' ', text) text", "lang", "if(doc_id = 76, 'other', source) source", "n_chars")
    changed = changed.union(spark.createDataFrame([(999, "new", "aa", "s", 1)], changed.schema))
    got = {r.doc_id: r for r in merkle.verify(changed, manifest).collect() if not r.verified}
    assert sorted(got) == [3, 5, 76, 999]
    assert got[5].folded_root not in (None, got[5].root) and got[3].folded_root is None and got[999].leaf is None
    assert merkle.build_manifest(docs.limit(0)) is None


def test_only_blocks_of_neighbours_climb(spark):
    rows = spark.range(2_000).selectExpr("id doc_id", "'text ' || id text", "'aa' lang", "'s' source", "1L n_chars")
    manifest = merkle.build_manifest(rows)
    assert manifest.nodes.count() == 10  # eight of leaves, one above them, one of the languages
    assert merkle.verify(rows, manifest).where("verified").count() == 2_000


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def ranked(rows, items, k):
    docs = [(r[0], Counter(words(r[1]))) for r in rows]
    n, total = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(w for _, c in docs for w in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    out = []
    for item, terms in asked.items():
        found = []
        for doc, c in docs:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms if c[w])
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return out


@pytest.mark.parametrize("k, shard", [(10, 1 << 14), (3, 20)])
def test_search_against_scoring_all_documents(spark, docs, rows, monkeypatch, k, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard)
    items = [(1, rows[4][1]), (2, "ba twice same"), (2, "né"), (3, None), (4, "nowhere"), (None, "KO x x ba"), (5, rows[76][1])]
    got = lexical_search.search(lexical_search.build_index(docs), spark.createDataFrame(items, "item_id long, text string"), k)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(ranked(rows, items, k), key=key)


def test_pruned_search_equals_full_scoring():
    # lists of one large shard, so that whole blocks are left unopened
    rng = np.random.default_rng(4)

    n, lengths = 12_000, rng.integers(5, 400, 12_000)
    lists = [np.sort(rng.choice(n, size, replace=False)) for size in (3, 400, 6000, 11_000)]
    parts = [(np.full(len(d), t, np.uint64), d, rng.integers(1, 400 if t == 2 else 9, len(d))) for t, d in enumerate(lists)]
    made = list(lexical_search._shard_rows(0, [pa.array(range(n))], [lengths], [tuple(map(np.concatenate, zip(*parts)))]))
    shard = lexical_search._Shard(pa.Table.from_batches(made[1:]), lengths, n, int(lengths.sum()))
    weights, score = [9000, 3000, 700, 90], np.zeros(n, np.int64)
    for (_, doc, times), w in zip(parts, weights):
        score[doc] += w * (10 ** 9 * times // (1000 * times + 8 * shard.norm[doc]))
    want = np.lexsort((np.arange(n), -score))[:10]
    opened, whole = [], shard._open
    shard._open = lambda blocks: opened.append(len(blocks)) or whole(blocks)
    doc, got = shard.best([0, 1, 2, 3], weights, np.arange(n), 10)
    assert doc.tolist() == want.tolist() and got.tolist() == score[want].tolist()
    assert sum(opened) < len(shard.first)


def common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], before + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_signature_likeness_is_that_of_the_edit_distance():
    rng = random.Random(1)
    a, b = (["".join(rng.choices("abcd", k=rng.choice([0, 1, 5, 30, 63, 64]))) for _ in range(200)] for _ in range(2))
    want = [2 * common(x, y) / max(1, len(x) + len(y)) if any(x[i: i + 4] in y for i in range(len(x) - 3)) else 0 for x, y in zip(a, b)]
    assert np.allclose(piecewise.signature_likeness(a, b), want)


def test_fingerprints(spark, docs, rows):
    got = piecewise.with_fingerprints(docs.selectExpr("*", "text as fingerprint"), {"text": "print", "fingerprint": "again"}).collect()
    alone = [(r[0], r[4], piecewise.fingerprint_texts(pa.array([r[1] or ""]))[0]) for r in rows]
    key = lambda r: tuple((x is None, x or 0) for x in r[:2]) + (r[2],)
    assert sorted(((r.doc_id, r.n_chars, r["print"]) for r in got), key=key) == sorted(alone, key=key)  # whatever stands beside a text
    assert all(r["print"] == r.again and r.node is not None or r.n_chars is None for r in got)
    assert piecewise.with_fingerprints(docs.limit(0), {"text": "print"}).collect() == []


def test_fingerprints_stay_alike_after_edits():

    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(n))  # made-up words
    texts = [prose(rng.randint(60, 3000)) for _ in range(200)]
    edited = [t[: len(t) // 2] + "an added line. " + t[len(t) // 2:] for t in texts]
    a, b = (piecewise.fingerprint_texts(pa.array(x)) for x in (texts, edited))
    assert piecewise.compare(a, b).min() > 0.6 and piecewise.compare(a, b).mean() > 0.9
    assert piecewise.compare(a, a[1:] + a[:1]).max() < 0.4
    assert piecewise.compare(a + ["1::", None], a + ["1::", None]).tolist() == [1.0] * 201 + [0.0]
