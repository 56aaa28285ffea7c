"""Tests that each undeclared field gets a single typed column, regardless of its name or how loads are batched."""

import json

import pytest

from mastwatch.sources.catalog import SCHEMAS
from mastwatch.sources.table import Step
from mastwatch.sources.typed_store import TypedStore
from tests.support import RECEIVED_AT, make_df, collect_sorted_rows

# Synthetic test documents; the last one is intentionally malformed.
DOCUMENTS = [
    '{"load": null, "Load": "high", "Date": "2024-03-25", "never": null}',
    '{"load": 1, "Load": 2, "a.`b`": true, "": [1]}',
    '{"load": "3", "Load": "low", "": {"x": 1}, "late": "x", "late": 4}',
    '{"lo\\u0061d": 5.0, "Load": "low", "late": 1e999}',
    '{"load": NaN}',
]


def documents(spark, start=0, end=None):
    rows = [
        (document_id, RECEIVED_AT, text) for document_id, text in enumerate(DOCUMENTS)
    ]
    return make_df(spark, rows[start:end], SCHEMAS["kpi_documents"])


@pytest.mark.parametrize("split, max_columns", [(0, 1000), (2, 1000), (0, 0), (2, 3)])
def test_infers_type_from_first_value_and_records_conflicts(
    spark, tmp_path, split, max_columns
):
    initial_store = TypedStore(spark, str(tmp_path), max_columns)
    initial_store.load(documents(spark, 0, split), Step("first"))
    spark.sql(f"DROP TABLE {initial_store.documents.name}")
    store = TypedStore(spark, str(tmp_path), max_columns)
    for _ in range(2):
        store.load(documents(spark, split), Step("second"))
    assert collect_sorted_rows(store.field_statistics()) == [
        ("", "array", 1, 1, None, None, None, None),
        ("Load", "string", 3, 1, 2, None, None, None),
        ("a.`b`", "boolean", 1, 0, None, None, None, None),
        ("late", "double", 2, 0, None, 4.0, 4.0, 4.0),
        ("load", "double", 2, 1, None, 1.0, 5.0, 3.0),
    ]
    assert collect_sorted_rows(store.conflicts.read()) == [
        (1, "Load", "2"),
        (2, "", '{"x":1}'),
        (2, "load", '"3"'),
    ]
    assert collect_sorted_rows(store.rejected.read(), "document_id") == [(4,)]
    assert len(store.documents.read().columns) == 4 + min(5, max_columns)
    column_name = dict(
        collect_sorted_rows(store.fields.read(), "field", "column_name")
    )["load"]
    if max_columns < 5:
        assert collect_sorted_rows(
            store.overflow.read().filter("field = 'load'"), "document_id", "number"
        ) == [(1, 1.0), (3, 5.0)]
    else:
        assert collect_sorted_rows(
            store.documents.read(), "document_id", column_name
        ) == [(0, None), (1, 1.0), (2, None), (3, 5.0)]


def test_preserves_all_fields_of_wide_document(spark, tmp_path):
    store = TypedStore(spark, str(tmp_path))
    document = {f"field {i}": float(i) for i in range(5001)}
    store.load(
        make_df(
            spark, [(1, RECEIVED_AT, json.dumps(document))], SCHEMAS["kpi_documents"]
        )
    )
    assert (
        dict(collect_sorted_rows(store.field_statistics(), "field", "max_number"))
        == document
    )
