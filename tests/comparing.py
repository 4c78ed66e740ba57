"""Helpers for comparing results, ignoring row order and matching floats to 9 decimal places."""

from dataclasses import dataclass
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import Row

from wordloom.schemas import TABLE_SCHEMAS

INPUT_TABLES = [name for name in TABLE_SCHEMAS if name != "model"]


@dataclass(frozen=True)
class QueryResult:
    name: str
    folder: str
    table: pa.Table
    plan: str

    @property
    def rows(self):
        return sorted(
            (Row(**row) for row in self.table.to_pylist()), key=lambda row: row[0]
        )


def parametrize_queries(fixtures, *query_names):
    """Parametrize the ``result`` fixture over each named query and one or more table fixtures."""
    cases = list(
        product(query_names, [fixtures] if isinstance(fixtures, str) else fixtures)
    )
    return pytest.mark.parametrize("result", cases, indirect=True, ids="-".join)


def run_sql(sql, data_dir):
    with duckdb.connect(
        config={"memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def rows_of(frame, *columns):
    return sorted(tuple(row) for row in frame.select(*(columns or ["*"])).collect())


def get_executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(frame):
    """Execute a DataFrame and return each exchange's uncompressed bytes, keyed by description."""
    frame.collect()
    shuffle_bytes = {}
    nodes = [frame._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            shuffle_bytes[node.simpleString(9)] = (
                node.metrics().apply("dataSize").value()
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return shuffle_bytes


def _is_exact_type(dtype):
    return not (pa.types.is_floating(dtype) or pa.types.is_list(dtype))


def _assert_same_column(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1.1e-9, err_msg=name
        )
    else:
        assert actual.equals(
            expected.cast(actual.type)
        ), f"{name}: {actual.diff(expected)}"
