"""The corpus pipeline, stage by stage, on whole tables."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tierflow.llm import decontamination, near_dedup
from tierflow.llm.common import read, stored


def test_each_stage_keeps_rows_of_the_one_before(spark, sf0001):
    docs = read(spark, sf0001)
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), "test-stage")
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(ids) == len(set(ids)) and set(ids) <= before, name
        assert len(ids) > len(before) / 2, name
        before = set(ids)
    assert docs.select("text").distinct().count() == docs.count()
    assert {r.class_id for r in near_dedup.near_duplicates(docs).collect()} == before
    assert not decontamination.contamination(docs, read(spark, sf0001, "benchmark")).where("contaminated").count()

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == before
    for parts in (*pieces.values(), *sequences.values()):
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
    assert all(sum(p[1] for p in parts) == parts[0][2] for parts in pieces.values())
    assert all(sum(p[1] for p in parts) <= 2048 for parts in sequences.values())
