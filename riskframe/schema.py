"""Names, keys and required columns of the lender's tables.

Jobs rely only on the columns named here. Other columns are handled by data type: string columns are
encoded or counted, and numeric columns are averaged.
"""

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ROW_NO = "row_no"
TARGET = "target"
DATA_SET = "data_set"
ID_COLUMNS = (APPLICANT_ID, CREDIT_ID, LOAN_ID, ROW_NO)

TRAIN = "application_train"
TEST = "application_test"
POS_CASH = "pos_cash_balance"
CREDIT_CARD = "credit_card_balance"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
INSTALLMENTS = "installments_payments"
BUREAU_LINES = "bureau_csv"
FOLD_PREDICTIONS = "fold_predictions"
SEARCH_TRIALS = "search_trials"

APPLICATION_TABLES = (TRAIN, TEST)
JOINED_HISTORY_TABLES = (POS_CASH, CREDIT_CARD, BUREAU, BUREAU_BALANCE, PREVIOUS)
HISTORY_TABLES = (*JOINED_HISTORY_TABLES, INSTALLMENTS)
RAW_TABLES = (*APPLICATION_TABLES, *HISTORY_TABLES)
TRAINING_TABLES = (TRAIN, *JOINED_HISTORY_TABLES)
FEATURE_TABLES = (*APPLICATION_TABLES, *JOINED_HISTORY_TABLES)

INTEGER = "integer"
NUMBER = "number"
TEXT = "text"

_LOAN_HISTORY_COLUMNS = {ROW_NO: INTEGER, APPLICANT_ID: INTEGER, LOAN_ID: INTEGER}

REQUIRED_COLUMNS = {
    TRAIN: {ROW_NO: INTEGER, APPLICANT_ID: INTEGER, TARGET: NUMBER},
    TEST: {ROW_NO: INTEGER, APPLICANT_ID: INTEGER},
    POS_CASH: _LOAN_HISTORY_COLUMNS,
    CREDIT_CARD: _LOAN_HISTORY_COLUMNS,
    BUREAU: {
        ROW_NO: INTEGER,
        CREDIT_ID: INTEGER,
        APPLICANT_ID: INTEGER,
        "credit_active": TEXT,
        "days_credit": NUMBER,
        "amt_credit_sum": NUMBER,
        "amt_credit_sum_debt": NUMBER,
        "amt_credit_sum_overdue": NUMBER,
    },
    BUREAU_BALANCE: {
        ROW_NO: INTEGER,
        CREDIT_ID: INTEGER,
        "months_balance": NUMBER,
        "status": TEXT,
    },
    PREVIOUS: _LOAN_HISTORY_COLUMNS,
    INSTALLMENTS: {ROW_NO: INTEGER, APPLICANT_ID: INTEGER},
}

# Schema of a credit bureau delivery line, in field order.
BUREAU_DELIVERY_FIELDS = {
    CREDIT_ID: "bigint",
    APPLICANT_ID: "bigint",
    "credit_active": "string",
    "credit_currency": "string",
    "credit_type": "string",
    "days_credit": "int",
    "days_credit_end": "int",
    "days_overdue": "int",
    "amt_credit_sum": "double",
    "amt_credit_sum_debt": "double",
    "amt_credit_sum_overdue": "double",
    "amt_annuity": "double",
}


class InputError(ValueError):
    """Raised when an input is missing or does not have the schema or format that a job requires."""
