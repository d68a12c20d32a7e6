"""Name keys, accent folding, slugs and ids on small inputs built here, and
against plain-Python versions over a whole table."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from tierflow.functions import keys as K
from tierflow.functions import text as X
from tierflow.sources.delimited import standard_names
from tierflow.sources.layers import read_table

EXAMPLES = {
    # name: (literal, ascii, substring, registry, employer)
    "BANCO AURORA S.A.": ("AURORA S.A.", "AURORA", "AURORA SA", "AURORA", "AURORA"),
    "SOL-BRASIL - PRUDENCIAL": ("SOL-BRASIL", "SOLBRASIL", "SOL PRUDENCIAL", "SOL BRASIL", "SOL BRASIL PRUDENCIAL"),
    "NOVO BANCO LUA LTDA": ("NOVO  LUA LTDA", "NOVO LUA", "NOVO LUA", "NOVO BANCO LUA", "NOVO LUA"),
    "Crédito Rio S/A": ("CRÉDITO RIO S/A", "CREDITO RIO", "CREDITO RIO SA", "CR DITO RIO", "CR DITO RIO"),
    "BANCO": ("", "", "", None, None),
    "LOJAS AZUIS": ("LOJAS AZUIS", "LOJAS AZUIS", "LOJAZUIS", "LOJAS AZUIS", "LOJAS AZUIS"),
}


@pytest.fixture(scope="module")
def names(spark):
    rows = [(n,) for n in EXAMPLES] + [(None,)]
    return spark.createDataFrame(rows, "nome string")


def test_name_key_examples(names):
    out = names.select("nome", K.name_key_literal("nome").alias("a"), K.name_key_ascii("nome").alias("b"),
                       K.name_key_substring("nome").alias("c"), K.name_key_registry("nome").alias("d"),
                       K.name_key_employer("nome").alias("e")).collect()
    got = {r["nome"]: (r["a"], r["b"], r["c"], r["d"], r["e"]) for r in out}
    for name, expected in EXAMPLES.items():
        assert got[name] == expected, name
    assert got[None] == (None, "", None, None, None)


def test_name_keys_ignore_case_and_accents_for_ascii(spark):
    df = spark.createDataFrame([("banco crédito s.a.",), ("BANCO CREDITO S.A.",)], "nome string")
    keys = {r[0] for r in df.select(K.name_key_ascii("nome")).collect()}
    assert keys == {"CREDITO"}


def _fold_py(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFKD", s)
    return "".join(c for c in d if not unicodedata.combining(c) and ord(c) < 128)


def test_fold_accents_matches_unicodedata_on_table(spark, sf001):
    names = read_table(spark, sf001, "complaint_rows").select("instituicao_financeira").distinct()
    rows = names.select("instituicao_financeira", X.fold_accents("instituicao_financeira").alias("f")).collect()
    assert rows
    for r in rows:
        assert r["f"] == _fold_py(r["instituicao_financeira"])


def test_fold_accents_examples_and_idempotence(spark):
    # Made-up names for the test, with odd characters.
    vals = ["Crédito", "PARTICIPAÇÕES", "A�B", "tab\there", "ĳssel ½", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    out = df.select("s", X.fold_accents("s").alias("f"), X.fold_accents(X.fold_accents("s")).alias("ff")).collect()
    got = {r["s"]: (r["f"], r["ff"]) for r in out}
    assert got["Crédito"][0] == "Credito"
    assert got["PARTICIPAÇÕES"][0] == "PARTICIPACOES"
    assert got["A�B"][0] == "AB"
    assert got["tab\there"][0] == "tab\there"
    assert got["ĳssel ½"][0] == _fold_py("ĳssel ½")
    assert got[None] == (None, None)
    assert all(f == ff for f, ff in got.values())


def test_strip_unprintable_keeps_latin1_letters(spark):
    df = spark.createDataFrame([("CÂMBIO\t S�A ™",)], "s string")
    assert df.select(X.strip_unprintable("s")).first()[0] == "CÂMBIO SA "


def test_canonical_id_law(spark):
    df = spark.createDataFrame([("00000038",), ("38",), ("00.000.038",), ("0",), (" ",), (None,), ("000",)], "c string")
    got = [r[0] for r in df.select(K.canonical_id("c")).collect()]
    assert got == ["38", "38", "38", "0", "0", "0", "0"]
    assert df.select(K.canonical_id("c", null_as=None)).collect()[5][0] is None


def test_surrogate_key_laws(spark):
    import hashlib

    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", "", "b")], "x string, y string, z string")
    got = [r[0] for r in df.select(K.surrogate_key("x", "y", "z")).collect()]
    assert got[0] != got[1]
    assert got[0] == got[2] == hashlib.md5("a||b".encode()).hexdigest()


def test_clean_text(spark):
    df = spark.createDataFrame([("  x\t",), ("N.A.",), (" ",), ("a b",), (None,)], "s string")
    assert [r[0] for r in df.select(X.clean_text("s")).collect()] == ["x", None, None, "a b", None]


def test_slugs():
    assert standard_names(["Nota média (%)", "2024 total", "%%", "Índice", "a-b", "A B"]) == \
        ["nota_media", "c_2024_total", "col", "indice", "a_b", "a_b_2"]
    assert X.slug_text("Quantidade de clientes – CCS") == "quantidade_de_clientes_ccs"


def test_slug_column_matches_driver_side(spark):
    heads = ["Recomendam para outras pessoas(%)", "employer-website", "Índice", "2024 total", "%%"]
    df = spark.createDataFrame([(h,) for h in heads], "h string")
    assert [r[0] for r in df.select(X.slug("h")).collect()] == [X.slug_text(h) for h in heads]
