"""Quarterly complaint files: consolidation into one typed trusted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.numbers import parse_int, parse_locale_decimal
from tierflow.functions.text import _col, clean_text

#: The seven integer count columns of a complaint row.
COUNT_COLUMNS = [
    "quantidade_de_reclamacoes_reguladas_procedentes",
    "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas",
    "quantidade_total_de_reclamacoes",
    "quantidade_total_de_clientes_ccs_e_scr",
    "quantidade_de_clientes_ccs",
    "quantidade_de_clientes_scr",
]
TEXT_COLUMNS = ["trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira"]
#: The 14 complaint fields, in file order.
COMPLAINT_FIELDS = ["ano", *TEXT_COLUMNS, "indice", *COUNT_COLUMNS]


def file_stem(c: Column | str) -> Column:
    """File name without folders and extension: '.../2021_tri_01.csv' gives '2021_tri_01'."""
    name = F.regexp_extract(_col(c), r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def file_name(c: Column | str) -> Column:
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def cleaned_complaint_columns() -> list[Column]:
    """The 14 complaint fields as cleaned text (trimmed; empty and 'n.a.' as NULL)."""
    return [clean_text(c).alias(c) for c in COMPLAINT_FIELDS]


def typed_complaint_columns() -> list[Column]:
    """The 14 complaint fields parsed from cleaned text (year and counts strictly
    integer, the index with a decimal comma and thousands points)."""
    return [
        parse_int("ano", clean=False).alias("ano"),
        *[F.col(c) for c in TEXT_COLUMNS],
        parse_locale_decimal("indice", clean=False).alias("indice"),
        *[parse_int(c, clean=False).alias(c) for c in COUNT_COLUMNS],
    ]


def consolidate_complaints(rows: DataFrame) -> DataFrame:
    """One typed row per complaint row, tagged with its quarter file's stem.

    Exact repeats stay; the empty trailing column is dropped. Text is cleaned
    in one projection and parsed in the next, so each cell is trimmed once.
    """
    cleaned = rows.select(file_stem("source_file").alias("fonte_tabela"), *cleaned_complaint_columns())
    return cleaned.select("fonte_tabela", *typed_complaint_columns())


def complaint_numbers(rows: DataFrame) -> DataFrame:
    """Index and counts parsed from text, plus whether the total equals its parts."""
    parts = [parse_int(c, "long").alias(c) for c in COUNT_COLUMNS]
    out = rows.select(F.col("indice").alias("indice_raw"),
                      parse_locale_decimal("indice").alias("indice"), *parts)
    a, b, c, t = (F.col(n) for n in COUNT_COLUMNS[:4])
    matches = F.when(a.isNull() | b.isNull() | c.isNull() | t.isNull(), F.lit(None).cast("boolean")) \
        .otherwise(t == a + b + c)
    return out.withColumn("total_matches", matches)


def complaints_consolidate(spark, data_dir: str) -> DataFrame:
    """Write the trusted complaints from the complaint rows in ``data_dir`` and return them as written."""
    from tierflow.session import run_folder
    from tierflow.sources.layers import read_table, write_layer

    trusted = consolidate_complaints(read_table(spark, data_dir, "complaint_rows"))
    return spark.read.parquet(write_layer(trusted, run_folder(spark, "complaints"), "trusted", "complaints"))


#: Client counts that can exceed the integer range are read as long.
LONG_COUNT_COLUMNS = COUNT_COLUMNS[4:]


def positional_complaints(text: DataFrame) -> DataFrame:
    """Complaint fields bound by position as text, typed: a numeric cell that,
    after trimming spaces, is not a plain integer literal in range becomes NULL
    and the row keeps its other values; text cells are unchanged."""
    def integer(c: str, dtype: str) -> Column:
        v = F.trim(F.col(c))
        return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast(dtype)).alias(c)

    return text.select(
        integer("ano", "int"), *[F.col(c) for c in TEXT_COLUMNS], F.col("indice"),
        *[integer(c, "int") for c in COUNT_COLUMNS[:4]],
        *[integer(c, "long") for c in LONG_COUNT_COLUMNS],
    )
