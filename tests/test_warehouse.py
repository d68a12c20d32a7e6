"""The flagship unification: typed complaints against a plain-Python parse, the
joins against DuckDB over the same trusted tables, and the load's steps."""

from __future__ import annotations

import re

import duckdb
import pytest

from helpers import assert_same_rows
from tierflow.operators.quality import ChecksFailed
from tierflow.plans.complaints import COMPLAINT_FIELDS, COUNT_COLUMNS, consolidate_complaints
from tierflow.sources.layers import read_table


def _clean(v):
    if v is None:
        return None
    t = v.strip()
    return None if t == "" or t.lower() == "n.a." else t


def _int(v):
    t = _clean(v)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -2**31 <= n < 2**31 else None


def _indice(v):
    t = _clean(v)
    if t is None:
        return None
    t = t.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None


def test_consolidated_complaints_match_python(spark, odd):
    rows = read_table(spark, odd, "complaint_rows")
    expected = []
    for r in rows.collect():
        stem = re.sub(r"\.[^.]*$", "", r["source_file"].rsplit("/", 1)[-1])
        vals = [stem, _int(r["ano"])]
        vals += [_clean(r[c]) for c in ("trimestre", "categoria", "tipo", "cnpj_if", "instituicao_financeira")]
        vals += [_indice(r["indice"])] + [_int(r[c]) for c in COUNT_COLUMNS]
        expected.append(tuple(vals))
    assert_same_rows(consolidate_complaints(rows).collect(), expected, "complaints")


JOIN_SQL = """
WITH b AS (SELECT * FROM banks WHERE cnpj IS NOT NULL AND cnpj NOT IN ('', '0')),
c AS (SELECT *, CASE WHEN regexp_replace(regexp_replace(cnpj_if, '[^0-9]', '', 'g'), '^0+', '') = '' THEN '0'
                     ELSE regexp_replace(regexp_replace(cnpj_if, '[^0-9]', '', 'g'), '^0+', '') END AS k
      FROM complaints WHERE cnpj_if IS NOT NULL AND cnpj_if NOT IN ('', '0'))
SELECT b.cnpj, b.segmento, b.nome, b.nome_processed, c.ano, c.trimestre, c.categoria, c.tipo, c.cnpj_if,
  c.instituicao_financeira, c.indice, c.quantidade_de_reclamacoes_reguladas_procedentes,
  c.quantidade_de_reclamacoes_reguladas_outras, c.quantidade_de_reclamacoes_nao_reguladas,
  c.quantidade_total_de_reclamacoes, c.quantidade_total_de_clientes_ccs_e_scr, c.quantidade_de_clientes_ccs,
  c.quantidade_de_clientes_scr, e.nome_processed, e.employer_sk, e.employer_name, e.reviews_count, e.culture_count,
  e.salaries_count, e.benefits_count, e.employer_website, e.employer_headquarters, e.employer_founded,
  e.employer_industry, e.employer_revenue, e.url, e.geral, e.cultura_e_valores, e.diversidade_e_inclusao,
  e.qualidade_de_vida, e.alta_lideranca, e.remuneracao_e_beneficios, e.oportunidades_de_carreira,
  e.recomendam_para_outras_pessoas, e.perspectiva_positiva_da_empresa, e.segmento, e.match_percent, e.nome
FROM b JOIN c ON b.cnpj = c.k JOIN employers e ON b.nome_processed = e.nome_processed
"""
