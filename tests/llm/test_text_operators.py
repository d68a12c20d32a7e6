"""Text operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm import (common, decontamination, exact_dedup, language, lattice_lm, licenses, near_dedup, packing, quality,
                          repeated_passages, token_files)
from tierflow.llm.encoder import WordEncoder, leading_space_words, spaced_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, node long, hash string, score string"


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    # invented words; null, blank, repeated, near-equal, long and non-ASCII texts
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(["ba", "ko", "Ri", "tu", "né", "x,"], k=rng.randint(1, 4))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, base = prose(60), prose(200).split()
    out = [None, "", "  \n", "one", "under the MIT License", prose(9000), "word " * 500, shared]
    out += [prose(80) + "\n" + shared + " " + prose(30) for _ in range(6)]
    out += [" ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:]) for i in range(8)]
    out += [out[8]] * 3 + [prose(rng.randint(1, 300)) for _ in range(20)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, "aa" if k % 2 else None, None, 1, "x", None) for k, v in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(docs, texts):
    groups = {}
    for k, v in texts.items():
        groups.setdefault(v or "", []).append(k)
    got = by_id(exact_dedup.exact_duplicates(docs))
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_golomb_codes_round_trip():
    for values in ([7], [0, 1, 2 ** 64 - 1], np.unique(np.random.default_rng(1).integers(0, 2 ** 63, 1000))):
        values = np.array(values, np.uint64)
        first, bits, unary, rest = exact_dedup.golomb_encode(values)
        assert (exact_dedup.golomb_decode(first, bits, len(values), unary, rest) == values).all()


def without_repeats(texts):
    """Words, removed words and the rest of each text, from a set of all windows before it."""
    seen, want = set(), {}
    for k in sorted(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[k] or "")
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            run = tuple(w[i:i + 20])
            if run in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(run)
        want[k] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return want


def test_repeated_passages(docs, texts):
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    assert {k: (r.n_words, r.n_removed, r.text) for k, r in got.items()} == without_repeats(texts)


def test_windows_around_a_common_line_are_spread(spark, monkeypatch):
    # made-up texts that share a line, each time beside other words; every third is repeated whole
    line = " ".join(f"line{i}" for i in range(12))
    texts = {k: " ".join([*(f"a{k % 200}x{i}" for i in range(15)), line, *(f"b{k % 200}x{i}" for i in range(15))]) for k in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    monkeypatch.setattr(repeated_passages, "OWNER_WINDOWS", 200)
    which, parts = repeated_passages.large_owners(docs, 64, 1 << 20)
    assert len(which) == 1 and parts.min() > 1  # only the line's owner
    monkeypatch.setattr(repeated_passages, "OWNER_BYTES", 2_000)
    monkeypatch.setattr(repeated_passages, "OWNER_WINDOWS", 20)
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    assert {k: (r.n_words, r.n_removed, r.text) for k, r in got.items()} == without_repeats(texts)


def test_only_large_owners_are_counted_in_rows(spark):
    # made-up texts: one passage in all of them, beside words of their own
    line = " ".join(f"line{i}" for i in range(60))
    docs = spark.range(400).selectExpr("id doc_id", f"'{line} ' || array_join(transform(sequence(1, 60), i -> 'w' || id || 'x' || i), ' ') text").repartition(4)
    size = docs.selectExpr("sum(octet_length(text))").first()[0]
    rows = repeated_passages.window_counts(docs, 500, 2_000, size // 2).collect()
    assert 0 < len(rows) < 50 and max(r.n for r in rows) >= 2_000


def near_classes(texts):
    """The least id of each text's class, from comparing the weighted runs of all pairs."""
    sets = {k: Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(v, r"[^\x20\x09-\x0D]+")) else Counter() for k, v in texts.items()}
    root = {k: k for k in texts}
    for a in texts:
        for b in range(a):
            if (texts[a] or "") == (texts[b] or "") or sets[a] and (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_duplicates(docs, texts):
    root = near_classes(texts)
    assert {k: r.class_id for k, r in by_id(near_dedup.near_duplicates(docs)).items()} == root
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()) == sorted(set(root.values()))


def test_crowded_buckets_without_a_common_centre(spark):
    # made-up texts: most share half of their words and are no copies; among them are copies of each other
    rng = random.Random(9)
    prose = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    shared = prose(120)
    texts = [shared + " " + prose(rng.choice([60, 80])) for _ in range(60)]
    texts += [text + " more" for text in texts[::3]]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {k: r.class_id for k, r in by_id(near_dedup.near_duplicates(docs)).items()} == near_classes(texts)


def test_near_copies_that_differ_in_repeated_lines(spark):
    # made-up texts: each also with a line added 40 times
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [prose(f"t{i}w", 300) + "\n" + line for i in range(6) for line in ("", (prose("line", 7) + "\n") * 40)]
    texts += [t + "\n" + prose("line", 7) for t in texts[1::2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {k: r.class_id for k, r in by_id(near_dedup.near_duplicates(docs)).items()}
    assert got == near_classes(dict(enumerate(texts))) == {**{k: k for k in range(12)}, **{12 + i: 2 * i + 1 for i in range(6)}}


def test_one_of_near_copies_that_share_an_id_stays(spark):
    # made-up texts: two near copies with the same id, two without ids, and two of which one has none
    prose = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(i, prose(name) + end) for name, ids in (("a", (1, 1)), ("b", (None, None)), ("c", (None, 2))) for i, end in zip(ids, ("", " more"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 1), ("b", None), ("c", 2)]
    assert near_dedup.near_duplicates(docs).where("kept").count() == 3


@pytest.mark.parametrize("broadcast_bytes", [common.BROADCAST_BYTES, 0])
def test_decontamination(spark, docs, texts, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(common, "BROADCAST_BYTES", broadcast_bytes)
    items = [(1, " ".join(words(texts[8])[20:60])), (2, "one"), (3, None), (4, " ".join(words(texts[8])[20:40]))]
    runs = {}
    for i, text in items:
        w = words(text)
        for j in range(max(1, len(w) - 12) if w else 0):
            runs.setdefault(tuple(w[j:j + 13]), set()).add(str(i))
    want = {}
    for k, v in texts.items():
        w, hit, found = words(v), set(), set()
        for run, of in runs.items():
            for j in range(len(w) - len(run) + 1):
                if tuple(w[j:j + len(run)]) == run:
                    hit |= set(range(j, j + len(run)))
                    found |= of
        want[k] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {k: (r.n_words, r.n_hit, r["items"], r.contaminated) for k, r in by_id(decontamination.contamination(docs, bench)).items()} == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids(spark, docs, texts, tmp_path, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    ids = {k: tokenizer.encode(v or "", add_special_tokens=False).ids + [1] for k, v in texts.items()}
    if name.startswith("word"):
        token_files.write_token_files(docs, f"{tmp_path}/ids", path)
        got = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect())
        assert [(r.doc_id, r.ids) for r in got] == sorted(ids.items())
        assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got)])[:-1].tolist()
        return
    pieces = packing.pack(packing.cut_texts(docs, path)).collect()
    for k in texts:
        assert b"".join(r.ids for r in sorted(pieces) if r.doc_id == k) == np.array(ids[k], "<u4").tobytes()
    for sequence in {r.sequence_id for r in pieces}:
        parts = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist() and sum(p[1] for p in parts) <= 2048


def ids_in_words_and_whole(name, split, texts):
    words = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), split)
    ids, counts = words.encode(texts)
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])], [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_keep_marks_and_separators_of_the_whole_text():
    # made-up texts: letters that end in a mark once normalised, before signs; control characters that aren't white space
    texts = ["GEZİ, yol", "\u0958, b", "é, ß. x", "a\x1cb", "a,\x1f b", "\x1d", "a,\t\x1e\n b; "]
    got, want = ids_in_words_and_whole("word_bpe_49k.json", spaced_words, texts)
    assert got == want


def test_words_keep_runs_of_white_space_whole():
    # made-up texts: as many words as if single spaces parted them, but with runs of white space
    texts = ["Name:\tX\nAge:\tY\n\n", "a\u00a0b  c", "\ta\tb\tc  d, \n", "one, two\nthree.", " a\tb", ""]
    got, want = ids_in_words_and_whole("byte_bpe_50k.json", leading_space_words, texts)
    assert got == want


@pytest.mark.parametrize("name, split", [("word_bpe_49k.json", spaced_words), ("byte_bpe_50k.json", leading_space_words)])
def test_strings_of_special_tokens_are_encoded_as_the_tokenizer_does(name, split, monkeypatch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    special = [t.content for t in plain.get_added_tokens_decoder().values()][0]
    texts = ["before", f"a b{special}\nc {special}", "a b c", special, "x" * 300 + " b"]  # made-up texts
    words = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), split)
    monkeypatch.setattr("tierflow.llm.encoder.KEPT_CHARS", 100)
    for _ in range(3):  # long words are forgotten in between
        ids, counts = words.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert words.chars < 2000


def test_every_text_has_a_finite_score(spark):
    # made-up texts in several scripts, all held out but one, and batches of empty texts
    texts = ["one two three two", None, "", "неизвестное слово", "未知的词 두 단어", "\x00 \U0001F600", "One two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = by_id(lattice_lm.score_texts(docs, F.col("doc_id") < 3, path))
    learned = Counter(w for t in texts[:3] for w in [*words(t, r"[^\x20\x09-\x0D]+"), None])  # None: the end
    total = learned.total() + 0.5 * (len(learned) + 1)
    for k, text in enumerate(texts):
        tokens = [*words(text, r"[^\x20\x09-\x0D]+"), None]
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(tokens), sum(t in learned for t in tokens), learned.total())
        assert np.isclose(got[k].base_score, sum(np.log10((learned[t] + 0.5) / total) for t in tokens))
        assert np.isfinite(got[k].score) and got[k].score <= 0


def test_licenses(docs):
    got = by_id(licenses.scan_licenses(docs))
    assert (got[4].base_labels, got[4].first_word, got[4].score, got[4].quoted) == ("mit", 0, 1.0, "")
    assert all(r.n_base == 0 and r.labels == "" and r.first_word is None for k, r in got.items() if k != 4)


def test_phrases_of_licenses_against_plain_search(spark):
    # made-up texts of words that licence phrases consist of
    rng = random.Random(3)
    parts = ["under the MIT", "license", "Apache License,", "version", "2", "cc-by-nc", "cc", "by", "nc", "under", "the", "é"]
    texts = {k: " ".join(rng.choices(parts, k=rng.randint(0, 60))) for k in range(80)} | {80: None}
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)))
    for k, text in texts.items():
        w = words(text)
        places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (got[k].n_words, got[k].n_base, got[k].first_word, got[k].last_word, got[k].base_labels) == (
            len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))


def test_quoted_license_texts(spark):
    # licence texts whole, cut and with changed words, inside made-up prose; key phrases alone aren't a licence text
    prose, want, texts = "some words about the weather in other places " * 40, {}, {}
    for t in licenses.LICENSE_TEXTS:
        w, key = t.text.split(), words(t.key_phrases[0])
        changed = [x if i % 15 or x.lower().strip(".,") in " ".join(t.key_phrases).lower() else "extra " + x for i, x in enumerate(w)]
        half = next(n for n in range(len(w) // 2, len(w) + 1) if " ".join(key) in " ".join(words(" ".join(w[:n]))))
        for part in (w, changed, w[:half + 6]):
            texts[len(texts)], want[len(want)] = f"{prose}{' '.join(part)} {prose}", t.label
        texts[len(texts)], want[len(want)] = f"{prose}{t.key_phrases[0]} {prose}", ""
    texts[len(texts)], want[len(want)] = " ".join(licenses.LICENSE_TEXTS[i].text for i in (0, 2)), "bsd,mit"
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {k: r.quoted for k, r in got.items()} == want


def test_lattice_sums_over_all_cuts():
    lattice = lattice_lm.Lattice([b" a", b"b", b"ab", b" ab", b" "], np.log([0.2, 0.3, 0.1, 0.15, 0.25]))
    assert np.allclose(10 ** lattice.words([b"ab", b"a"]), [0.2 * 0.3 + 0.15 + 0.25 * 0.1, 0.2])


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.language_report(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.quality_scores_report(spark, sf001).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    byte = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_dedup.exact_duplicates(none), exact_dedup.drop_exact_duplicates(none), repeated_passages.remove_repeated_passages(none),
                   near_dedup.near_duplicates(none), decontamination.contamination(none, items), packing.pack(packing.cut_texts(none, byte)),
                   licenses.scan_licenses(none), lattice_lm.score_texts(none, F.lit(True), byte), language.identify(none, *language.fit(none)),
                   quality.quality_scores(none, labels)):
        assert result.collect() == []
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {1.0}
    assert not any(r.contaminated for r in decontamination.contamination(docs, items).collect())
