"""Test CSV reading, writing and validation. All inputs are synthetic, and some are deliberately malformed."""

import pytest

from riskframe import schema
from riskframe.plans.raw_tables import load_csv_tables
from riskframe.queries.features import feature_matrix
from riskframe.schema import InputError
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.csv_lines import validate_lines
from riskframe.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows
from tests.made_up import INF, table

SINGLE_LINE_STRINGS = [
    " pad ",
    " ",
    "\t",
    "a,\0b",
    '"',
    '""',
    'say "no"',
    '"a"',
    "back\\",
    '\\"',
    "#1",
    "Café",
    "x" * 70_000,
]
MULTILINE_STRINGS = ["a\nb", "a\r\nb", "a\r", "\n"]
NUMBERS = [0.1 + 0.2, INF, -INF, 5e-324, 1.7976931348623157e308, None]


@pytest.mark.parametrize(
    ("multiline", "texts"),
    [(False, SINGLE_LINE_STRINGS), (True, SINGLE_LINE_STRINGS + MULTILINE_STRINGS)],
)
def test_round_trip_preserves_values(spark, tmp_path, multiline, texts):
    rows = [
        (text, 2**63 - 1 - i, NUMBERS[i % len(NUMBERS)], text)
        for i, text in enumerate([*texts, None])
    ]
    df = table(spark, rows, "first string, id bigint, x double, last string")
    write_csv(df, str(tmp_path), missing="NA")
    loaded_df = read_csv(spark, str(tmp_path), dict(df.dtypes), multiline=multiline)
    assert list(map(tuple, loaded_df.orderBy("id", ascending=False).collect())) == rows


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "T.csv").write_text(
        "ID,Amt.Due,USE,NOTE,BLANK\n1,NA,inf,n/a,\n2,3,0.5,30d,null\n+3,1e2,1,7,NaN\n"
    )
    df = read_table(spark, str(tmp_path), "t")
    assert df.dtypes == [
        ("id", "bigint"),
        ("amt_due", "double"),
        ("use", "double"),
        ("note", "string"),
        ("blank", "double"),
        ("row_no", "bigint"),
    ]
    assert_same_rows(
        df,
        [
            (1, None, INF, None, None, 1),
            (2, 3.0, 0.5, "30d", None, 2),
            (3, 100.0, 1.0, "7", None, 3),
        ],
    )


def test_rows_are_numbered_in_file_order_across_splits(spark, any_size, tmp_path):
    for name, numbers in {"a.csv": range(1, 301), "b.csv": range(301, 2001)}.items():
        (tmp_path / name).write_text(
            "N\n" + "".join(f"{number}\n" for number in numbers)
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered_df = read_csv(spark, str(tmp_path), {"n": "bigint"}, order="row_no")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(numbered_df, [(number, number) for number in range(1, 2001)])


def test_digit_only_category_in_test_set_is_read_as_string(spark, tmp_path):
    (tmp_path / "application_train.csv").write_text("SK_ID_CURR,CODE\n1,007\n2,X\n")
    (tmp_path / "application_test.csv").write_text("SK_ID_CURR,CODE\n3,007\n")
    tables = read_tables(
        spark, str(tmp_path), ["application_train", "application_test"]
    )
    assert tables["application_test"].first().code == "007"


def test_load_returns_control_totals_for_written_table(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "ROW_NO,X,NOTE\n1,2.5,ab\n2,Infinity,ab\n3,NA,\U0001f4b3\n", encoding="utf-8"
    )
    schemas = {"t": {"row_no": "int", "x": "double", "note": "string"}}
    totals = load_csv_tables(spark, str(tmp_path), schemas, str(tmp_path / "out"))
    assert_same_rows(
        totals,
        [
            ("t", "row_no", 3, 0, 3, 6.0),
            ("t", "x", 3, 1, 2, 2.5),
            ("t", "note", 3, 0, 2, 5.0),
        ],
    )
    assert dict(read_table(spark, str(tmp_path / "out"), "t").dtypes) == schemas["t"]


def test_header_mismatch_and_missing_input_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "t.csv").write_text("B,A\n1,2\n")
    with pytest.raises(
        InputError, match=r"is \['b', 'a'\], but \['a', 'b'\] was expected"
    ):
        read_csv(spark, str(tmp_path / "t.csv"), {"a": "int", "b": "int"})
    with pytest.raises(InputError, match="no input called other"):
        read_table(spark, str(tmp_path), "other")


@pytest.mark.parametrize(
    ("second_file", "message"),
    [
        ("B,A\n1,2\n", "header does not conform"),
        ("A,B\n1,12 500\n", "b must be int"),
        ("A,B\n1,2,3\n", "MALFORMED"),
    ],
)
def test_read_fails_on_malformed_file(spark, tmp_path, second_file, message):
    (tmp_path / "1.csv").write_text("A,B\n" + "1,2\n" * 10)
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_validate_lines_assigns_first_matching_status(spark):
    expected = {
        '1,"a,""b""",2.5e1': ("ok", 1, 'a,"b"', 25.0),
        '"+07","NA",': ("ok", 7, None, None),
        "1, NA,.5": ("ok", 1, " NA", 0.5),
        '1,"' + '""' * 50_000 + '",1': ("ok", 1, '"' * 50_000, 1.0),
        "1,a": ("bad_shape", None, None, None),
        '1,"a,30d': ("bad_shape", None, None, None),
        '1,a"b,1': ("bad_shape", None, None, None),
        ",a,30d": ("bad_number", None, None, None),
        "2147483648,a,1": ("bad_number", None, None, None),
        "1,a,Infinity": ("bad_number", None, None, None),
        "null,a,1": ("no_key", None, None, None),
        "ID,NOTE,X": ("skipped", None, None, None),
        "": ("skipped", None, None, None),
        None: ("skipped", None, None, None),
    }
    lines = table(spark, [(line,) for line in expected], "line_text string")
    validated_df = validate_lines(
        lines, {"id": "int", "note": "string", "x": "double"}, "id"
    )
    assert {row[0]: row[1:] for row in validated_df.collect()} == expected


def test_row_limit_applies_before_parsing_and_type_inference(spark, tmp_path):
    table_dir = tmp_path / "t.csv"
    table_dir.mkdir()
    (table_dir / "a [1].csv").write_text('N,NOTE\n1,"two\nlines"\n2,\n')
    (table_dir / "b.csv").write_text("N,NOTE\n3,x\n12 500,spoiled\nthree,fields,here\n")
    (table_dir / "c.csv").write_text("N,NOTE\n,,,\n")
    head_df = read_table(spark, str(tmp_path), "t", csv_head=3)
    assert_same_rows(head_df, [(1, "two\nlines", 1), (2, None, 2), (3, "x", 3)])


def test_feature_matrix_handles_multiline_fields_and_header_only_history_tables(
    spark, tiny_dir, tmp_path
):
    for name, df in read_tables(spark, tiny_dir, schema.JOINED_HISTORY_TABLES).items():
        (tmp_path / f"{name}.csv").write_text(
            ",".join(df.drop("row_no").columns).upper() + "\n"
        )
    (tmp_path / "application_train.csv").write_text(
        'SK_ID_CURR,TARGET,JOB\n1,0,cook\n2,1,"clerk,\nsenior"\n'
    )
    (tmp_path / "application_test.csv").write_text(
        'SK_ID_CURR,JOB\n3,"clerk,\nsenior"\n'
    )
    matrix = feature_matrix(spark, str(tmp_path)).selectExpr(
        "sk_id_curr", "job", "array_compact(history)"
    )
    assert_same_rows(matrix, [(1, 0, []), (2, 1, []), (3, 1, [])])
