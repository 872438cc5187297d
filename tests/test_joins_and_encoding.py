"""Test skew-safe joins, rollups and dictionary encoding on synthetic data."""

import pytest

from riskframe.operators.encoding import Dictionaries
from riskframe.operators.joins import (
    lookup_join,
    find_skewed_keys,
    semi_join,
    suffix_duplicate_columns,
)
from riskframe.operators.rollup import Rollup
from riskframe.plans.upkeep import DictionaryStore
from tests.comparison import assert_same_rows
from tests.made_up import INF, NAN, EDGE_CASE_STRINGS, table

KEYS = [7] * 200 + [None] * 100 + list(range(60))


def create_skewed_key_df(spark):
    return table(spark, list(enumerate(KEYS)), "id int, key bigint")


def test_lookup_join_returns_each_left_row_once(spark, any_size):
    lookup_df = table(
        spark, [(key, f"v{key}") for key in range(5, 80)], "key int, value string"
    )
    expected = [
        (key, i, f"v{key}" if key is not None and key >= 5 else None)
        for i, key in enumerate(KEYS)
    ]
    assert_same_rows(
        lookup_join(create_skewed_key_df(spark), lookup_df, ["key"], ["id"]), expected
    )


def test_lookup_join_with_empty_lookup_preserves_row_count(spark, any_size):
    assert lookup_join(
        create_skewed_key_df(spark),
        table(spark, [], "key bigint, x int"),
        ["key"],
        ["id"],
    ).count() == len(KEYS)


def test_salt_count_is_proportional_to_key_frequency(spark, as_if_huge):
    null_key_salts, hot_key_salts = sorted(
        row["_n_salts"]
        for row in find_skewed_keys(
            create_skewed_key_df(spark), ["key"], ["id"]
        ).collect()
    )
    assert 4 <= null_key_salts <= 9 and 10 <= hot_key_salts <= 16


def test_semi_join_keeps_rows_with_matching_keys(spark, any_size):
    keys_df = table(spark, [(7,), (7,), (3,), (None,), (999,)], "key bigint")
    assert_same_rows(
        semi_join(create_skewed_key_df(spark), keys_df, ["id"]),
        [row for row in enumerate(KEYS) if row[1] in (3, 7)],
    )


def test_only_duplicate_column_names_are_suffixed(spark):
    summary_dfs = [
        table(spark, [], "key int, a int, b int"),
        table(spark, [], "key int, B int, c int"),
    ]
    renamed_dfs = suffix_duplicate_columns(
        ["key", "a", "a_x"], summary_dfs, ["_x", "_y"], "key"
    )
    assert [df.columns for df in renamed_dfs] == [
        ["key", "a_x_x", "b"],
        ["key", "B_y", "c"],
    ]


HISTORY_ROWS = [
    (1, 3.0, "a", None),
    (1, NAN, "A", None),
    (1, None, None, None),
    (2, INF, "a", "x"),
    (None, 1.0, "a", "x"),
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"fill": -99}, [(1, 3, -65.0, 3.0, 3, 1), (2, 1, INF, INF, 1, 1)]),
        ({"null_is_category": False}, [(1, 3, 3.0, 3.0, 2, 0), (2, 1, INF, INF, 1, 1)]),
    ],
)
def test_merged_partial_aggregates_match_full_rollup(spark, options, expected):
    rollup = Rollup("key", means=["x"], totals=["x"], categories=["c", "d"], **options)
    full_df, first_df, second_df = (
        table(spark, rows, "key int, x double, c string, d string")
        for rows in (HISTORY_ROWS, HISTORY_ROWS[:1], HISTORY_ROWS[1:])
    )
    assert_same_rows(rollup.of(full_df), expected)
    assert_same_rows(
        rollup.finish(
            rollup.merge(rollup.partials(first_df).union(rollup.partials(second_df)))
        ),
        expected,
    )


def categories(spark, values, start=0):
    return table(spark, list(enumerate(values, start)), "row_no bigint, c string")


def test_codes_are_assigned_in_first_seen_order(spark, tmp_path):
    train_df = categories(spark, ["b", "a", None, "b", "c"])
    dictionaries = Dictionaries.fit({"t": train_df}, "row_no", str(tmp_path))
    assert_same_rows(
        dictionaries.encode(train_df, "t", ["row_no"]), enumerate([0, 1, -1, 0, 2])
    )
    new_df = categories(spark, ["c", "z", None, "b"])
    assert_same_rows(
        dictionaries.encode(new_df, "t", ["row_no"]), enumerate([2, -1, -1, 0])
    )


def test_loaded_dictionaries_decode_to_original_values(spark, any_size, tmp_path):
    df = categories(
        spark, EDGE_CASE_STRINGS * 12 + [f"rare {number}" for number in range(100)]
    )
    encoded_df = Dictionaries.fit({"t": df}, "row_no", str(tmp_path)).encode(
        df, "t", ["row_no"]
    )
    assert_same_rows(
        Dictionaries.load(spark, str(tmp_path)).decode(
            encoded_df, "t", ["row_no"], ["c"]
        ),
        df,
    )


def test_extend_preserves_existing_codes_and_ignores_duplicates(spark, tmp_path):
    store = DictionaryStore(spark, str(tmp_path))
    store.extend({"t": categories(spark, ["b", "a"], start=100)}, "first")
    for batch in ("second", "second", "second_again"):
        store.extend({"t": categories(spark, ["z", "a", None, "y"])}, batch)
    expected = [
        ("b", 0, "first"),
        ("a", 1, "first"),
        ("z", 2, "second"),
        ("y", 3, "second"),
    ]
    assert_same_rows(store.read().select("value", "code", "batch"), expected)
    assert_same_rows(
        store.dictionaries().encode(categories(spark, ["y"]), "t", ["row_no"]), [(0, 3)]
    )
