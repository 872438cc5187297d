"""Small synthetic test tables covering the edge cases allowed in the input data.

They include nulls, NaN, infinities, integer boundary values, strings that differ only in case, padding or Unicode
normalization, duplicate rows, orphaned foreign keys, unordered row numbers with gaps, and a skewed key with a
third of the rows.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe import schema
from riskframe.learning.search import SEARCH_SPACE
from riskframe.operators.columns import create_small_df

NAN = float("nan")
INF = float("inf")

_APPLICATION_COLUMNS = (
    "contract_type:s income_type:s education:s occupation:s employer:s cnt_children:i cnt_instalment:i amt_income:d "
    "amt_credit:d amt_annuity:d amt_goods:d days_birth:i days_employed:i car_age:i region_grade:i apply_hour:i "
    "ext_score_1:d ext_score_2:d ext_score_3:d"
)
_LOAN_COLUMNS = "row_no:l sk_id_prev:l sk_id_curr:l"
_COLUMNS = {
    schema.TRAIN: f"sk_id_curr:l row_no:l target:i {_APPLICATION_COLUMNS}",
    schema.TEST: f"sk_id_curr:l row_no:l {_APPLICATION_COLUMNS}",
    schema.BUREAU: "sk_id_bureau:l row_no:l sk_id_curr:l credit_active:s credit_currency:s credit_type:s days_credit:i "
    "days_credit_end:i days_overdue:i amt_credit_sum:d amt_credit_sum_debt:d amt_credit_sum_overdue:d amt_annuity:d",
    schema.BUREAU_BALANCE: "row_no:l sk_id_bureau:l months_balance:i status:s",
    schema.PREVIOUS: f"{_LOAN_COLUMNS} contract_type:s contract_status:s goods_category:s seller:s amt_asked:d amt_credit:d "
    "amt_annuity:d down_payment_rate:d cnt_payment:i days_decision:i",
    schema.POS_CASH: f"{_LOAN_COLUMNS} months_balance:i cnt_instalment:i cnt_instalment_left:i amt_outstanding:d "
    "days_past_due:i contract_status:s pay_channel:s",
    schema.CREDIT_CARD: f"{_LOAN_COLUMNS} months_balance:i amt_balance:d amt_limit:d amt_drawn:d amt_payment:d limit_use:d "
    "days_past_due:i contract_status:s",
    schema.INSTALLMENTS: f"{_LOAN_COLUMNS} instalment_no:i days_due:i days_paid:i amt_instalment:d amt_payment:d",
    schema.BUREAU_LINES: "row_no:l file_name:s line_text:s",
    schema.FOLD_PREDICTIONS: "run_id:s fold:i sk_id_curr:l data_set:s score:d",
    schema.SEARCH_TRIALS: "search_id:l trial_no:i "
    + " ".join(
        f"{name}:{'i' if bounds.scale == 'integer' else 'd'}"
        for name, bounds in SEARCH_SPACE.items()
    )
    + " folds:f",
}
_TYPES = {
    "l": pa.int64(),
    "i": pa.int32(),
    "d": pa.float64(),
    "s": pa.string(),
    "f": pa.list_(pa.struct([("n_rows", pa.int64()), ("auc", pa.float64())])),
}
SCHEMAS = {
    table: pa.schema([(column[:-2], _TYPES[column[-1]]) for column in columns.split()])
    for table, columns in _COLUMNS.items()
}

EDGE_CASE_STRINGS = [
    "Active",
    "Active",
    "Active",
    "ACTIVE",
    "Active ",
    " ",
    "",
    None,
    None,
    "NA",
    "Café",
    "Café",
    "\U0001f4b3",
    'say "no", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "#1",
    "x" * 3000,
    "x" * 3000 + "y",
]

_TRAIN_IDS = range(1, 121)
_TEST_IDS = range(118, 161)
_CREDIT_IDS = range(2**53, 2**53 + 400)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema string."""
    struct = StructType.fromDDL(schema_ddl)
    return create_small_df(
        spark, (dict(zip(struct.names, row, strict=True)) for row in rows), struct
    )


def write_table(output_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the input table's schema, filling missing columns with null."""
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]),
        output_dir / f"{table_name}.parquet",
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Generate edge-case data for every input table and write it to Parquet."""
    rng = random.Random(seed)
    for table_name in schema.RAW_TABLES:
        write_table(
            output_dir,
            table_name,
            _with_row_numbers(rng, _generate_raw_rows(rng, table_name)),
        )
    write_table(
        output_dir,
        schema.BUREAU_LINES,
        _with_row_numbers(rng, _generate_delivery_lines(rng)),
    )
    write_table(
        output_dir,
        schema.FOLD_PREDICTIONS,
        _with_duplicates(rng, _generate_predictions(rng)),
    )
    write_table(
        output_dir, schema.SEARCH_TRIALS, _with_duplicates(rng, _generate_trials(rng))
    )


def _with_row_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        row | {"row_no": row_no}
        for row, row_no in zip(rows, rng.sample(range(-50, 100_000), len(rows)))
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40
    return rng.sample(all_rows, len(all_rows))


def _random_parent_id(rng: random.Random, ids: range) -> int | None:
    return rng.choices(
        [ids[3], None, ids[-1] + rng.randint(1, 5), rng.choice(ids)], [33, 8, 4, 55]
    )[0]


def _random_value(rng: random.Random, field: pa.Field) -> object:
    if field.name == "sk_id_curr":
        return _random_parent_id(rng, range(1, 161))
    if field.name == "sk_id_bureau":
        return _random_parent_id(rng, _CREDIT_IDS)
    if field.name == "status":
        return rng.choice(["C", "C", "0", "0", "X", "c", "1", "1 ", "5", None])
    if field.type == pa.string():
        return (
            rng.choice(EDGE_CASE_STRINGS)
            if rng.random() < 0.8
            else f"rare {rng.randint(0, 99)}"
        )
    if field.name == "ext_score_1":
        return None
    if field.name in ("amt_goods", "amt_asked"):
        return rng.random() * 1e5
    if field.name in ("amt_limit", "amt_credit_sum_overdue"):
        return rng.choices([0.0, 12.5, INF], [70, 28, 2])[0]
    if field.name in ("region_grade", "days_decision"):
        return rng.choice([-128, 0, 127])
    if field.type == pa.float64():
        # Multiples of 0.25 sum exactly in floating point, so totals cancel to zero regardless of summation order.
        return rng.choices(
            [rng.randint(-8, 40) / 4, 0.0, -0.0, None, NAN, INF, -INF],
            [60, 16, 2, 12, 6, 2, 2],
        )[0]
    return rng.choices(
        [rng.randint(-9, 1), None, -(2**31), 2**31 - 1], [84, 12, 2, 2]
    )[0]


def _generate_raw_rows(rng: random.Random, table_name: str) -> list[dict]:
    def make_row(**overrides: int) -> dict:
        return {
            field.name: _random_value(rng, field) for field in SCHEMAS[table_name]
        } | overrides

    if table_name == schema.TRAIN:
        return [
            make_row(sk_id_curr=key, target=int(rng.random() < 0.3))
            for key in _TRAIN_IDS
        ]
    if table_name == schema.TEST:
        return [make_row(sk_id_curr=key) for key in _TEST_IDS]
    if table_name == schema.BUREAU:
        return [make_row(sk_id_bureau=key) for key in _CREDIT_IDS]
    return _with_duplicates(rng, [make_row() for _ in range(300)])


def _generate_delivery_lines(rng: random.Random) -> list[dict]:
    """Generate raw bureau CSV lines, many of them deliberately malformed."""
    texts = [
        "Active",
        '"Active"',
        '"a,b"',
        '"say ""no"""',
        '""""',
        '""',
        "NA",
        '"NA"',
        " NA",
        "back\\",
        "y" * 9000,
    ]
    numbers = {
        "int": ["-5", "+7", "007", '"-30"', "2147483647", "", "null"],
        "double": ["0", "1.5", "-.5", "2.", "1e2", "2.5E-1", "NaN", "n/a"],
    }
    invalid_values = [
        "12 500",
        "30d",
        " 5",
        "5 ",
        "1.0",
        "2147483648",
        "9" * 20,
        "inf",
        "0x10",
        "٣",
        '"open',
        'a"b',
        '"a"b',
    ]

    def make_line() -> str | None:
        fields = [
            str(_random_parent_id(rng, _CREDIT_IDS) or "NA"),
            str(_random_parent_id(rng, range(1, 161)) or ""),
        ]
        fields += [
            rng.choice(numbers.get(dtype, texts))
            for dtype in list(schema.BUREAU_DELIVERY_FIELDS.values())[2:]
        ]
        if rng.random() < 0.25:
            fields[rng.randrange(len(fields))] = rng.choice(invalid_values)
        line = ",".join(fields)
        header = ",".join(schema.BUREAU_DELIVERY_FIELDS).upper()
        return rng.choices(
            [line, line + ",", line[:25], line + "\n", header, "", " ", None],
            [86] + [2] * 7,
        )[0]

    lines = [
        {
            "file_name": f"part_{min(rng.randint(0, 60), 30)}.csv",
            "line_text": make_line(),
        }
        for _ in range(400)
    ]
    return [*lines, {"file_name": "blank.csv", "line_text": ""}]


def _generate_predictions(rng: random.Random) -> list[dict]:
    scorers = {
        "004e17": rng.random,
        "coarse": lambda: rng.choice([0.0, 0.5, 0.5, 0.5, 1.0]),
        "crowd0": lambda: 0.3 + rng.random() * 1e-7,
        "flat00": lambda: 0.25,
    }
    rows = []
    for run_id, scorer in scorers.items():
        assignments = [
            (rng.randrange(5), key, "valid") for key in (*range(1, 118), 999)
        ]
        assignments += [
            (fold, key, "test")
            for fold in range(3 if run_id == "coarse" else 5)
            for key in range(121, 165)
        ]
        for fold, key, data_set in assignments:
            score = (
                scorer()
                if run_id == "flat00" or rng.random() < 0.95
                else rng.choice([None, NAN])
            )
            rows.append(
                {
                    "run_id": run_id,
                    "fold": fold,
                    "sk_id_curr": key,
                    "data_set": data_set,
                    "score": score,
                }
            )
    return [
        *rows,
        {
            "run_id": "lonely",
            "fold": 0,
            "sk_id_curr": 125,
            "data_set": "test",
            "score": 0.5,
        },
    ]


def _generate_trials(rng: random.Random) -> list[dict]:
    def make_folds() -> list | None:
        def make_fold() -> dict | None:
            n_rows = rng.choice([10, 10, 30, 0, -1, None])
            auc = rng.choice([0.1, 0.7, 0.7, 0.8, None, NAN])
            return {"n_rows": n_rows, "auc": auc} if rng.random() < 0.95 else None

        return (
            [make_fold() for _ in range(rng.randint(0, 6))]
            if rng.random() < 0.9
            else None
        )

    def make_trial(search_id: int, trial_no: int, fold_results: list | None) -> dict:
        parameters = {
            name: bounds.value_at(rng.random()) for name, bounds in SEARCH_SPACE.items()
        }
        return {
            "search_id": search_id,
            "trial_no": trial_no,
            "folds": fold_results,
        } | parameters

    trial_counts = {1: 100, 2: 12, 3: 1}
    return [
        make_trial(search_id, i, make_folds())
        for search_id, n in trial_counts.items()
        for i in range(1, n + 1)
    ] + [make_trial(4, 2, [])]
