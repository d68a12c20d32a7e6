"""A file's header is its first stored line, however many part files hold the lines; folding and rounding at their edges."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from tierflow.functions import text as X
from tierflow.plans.transactions import half_up


def test_every_character_folds_like_unicodedata(spark):
    chars = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c <= 0xDFFF]
    texts = ["".join(chars[i: i + 500]) for i in range(0, len(chars), 500)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = dict(df.select("i", X.fold_accents("t")).collect())
    want = {i: "".join(x for x in unicodedata.normalize("NFKD", t) if ord(x) < 128) for i, t in enumerate(texts)}
    assert got == want


def test_rounding_once_from_the_exact_ratio(spark):
    df = spark.createDataFrame([(1234499999, 10 ** 10), (1, 8), (12345, 10 ** 5), (0, 3)], "a long, b long")
    assert [r[0] for r in df.select(half_up(F.col("a") * 100, F.col("b"))).collect()] == [12.34, 12.5, 12.35, 0.0]
