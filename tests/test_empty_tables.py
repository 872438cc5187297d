"""Test empty input tables: reports still list every table and column, and jobs succeed or raise a clear error."""

import pytest

from riskframe.queries import categories, features, inputs, scores, updates
from riskframe.schema import InputError
from tests.made_up import SCHEMAS, write_table


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "n_rows", "on_every_row"),
    [
        (
            inputs.column_profile,
            102,
            {"n_rows": 0, "has_missing": False, "min_value": None},
        ),
        (inputs.compact_tables, 102, {"action": "skip"}),
        (inputs.footprint_report, 8, {"bytes_before": 0, "bytes_after": 0}),
        (
            inputs.narrowing_loss_report,
            30,
            {"n_values": 0, "n_merged": 0, "max_abs_error": None},
        ),
        (inputs.validate_inputs, 6, {"n_rows": 0, "top_key": None, "top_key_rows": 0}),
        (
            categories.unseen_category_report,
            5,
            {"dictionary_size": 0, "n_null": 0, "top_unseen": None},
        ),
        (
            categories.approx_category_cardinality,
            21,
            {"n_values": 0, "approx_distinct": 0},
        ),
        (features.feature_auc_screen, 65, {"n_rows": 0, "auc": None}),
        (scores.write_submissions, 0, {}),
        (updates.upsert_bureau_credits, 0, {}),
    ],
)
def test_query_handles_empty_tables(spark, empty_dir, query, n_rows, on_every_row):
    rows = query(spark, empty_dir).collect()
    assert [{column: row[column] for column in on_every_row} for row in rows] == [
        on_every_row
    ] * n_rows
