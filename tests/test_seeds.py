"""Types found in the values of seed files."""

from __future__ import annotations

from tierflow.sources import seeds


def test_each_file_gets_its_own_narrowest_types(spark):
    # made-up files with the same columns
    values = {"a": [("1", "2024-01-02", "007", "true", "x1"), (" 2 ", "", "8", "FALSE", None)],
              "b": [("3000000000", "2024-01-02 10:00:00", "1.5", "no", ""), ("4", "2024-02-03", "-2e3", "true", " ")],
              "c": [("1.5", "2024-02-31", "99999999999999999999", "", None), ("2024-01-02", None, "1", None, None)]}
    rows = spark.createDataFrame([(k, *v) for k, some in values.items() for v in some], "f string, n string, d string, m string, b string, bank_id string")
    found = seeds.inferred_types(rows.repartition(5), "f")
    assert {k: list(types.values()) for k, (_, types) in found.items()} == {
        "a": ["int", "date", "string", "boolean", "string"],
        "b": ["bigint", "timestamp", "double", "string", "string"],
        "c": ["string", "string", "double", "string", "string"]}
    assert all(n == 2 for n, _ in found.values())
