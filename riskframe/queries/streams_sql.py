"""DuckDB reference SQL for the final results of :mod:`riskframe.queries.streams`, computed from static tables.

The loan balance features and credit spacing reuse the SQL in :mod:`riskframe.queries.histories_sql`.
"""

from riskframe.queries.features_sql import FEATURE_MATRIX
from riskframe.queries.histories_sql import IS_LATE
from riskframe.queries.inputs_sql import VALIDATED_LINES
from riskframe.queries.scores_sql import MEAN_BLENDS
from riskframe.queries.searches_sql import RUNNING_BEST_TRIALS
from riskframe.queries.sql_parts import format_list

DELIVERY_LINE_COUNTS = f"""
    SELECT line.file_name, count(*) AS n_lines, count(*) - count(verdict) AS n_skipped,
           {format_list(("ok", "bad_shape", "bad_number", "no_key"), "count(*) FILTER (WHERE verdict = '{0}') AS n_{0}")},
           coalesce(sum(amt_credit_sum), 0) AS total_credit
    FROM bureau_csv line LEFT JOIN ({VALIDATED_LINES}) USING (row_no) GROUP BY line.file_name"""

LATE_PAYMENT_FLAGS = f"""
    SELECT sk_id_bureau, max(if(months_balance >= -3, 1, 0)) AS has_fresh_installment,
           max(if({IS_LATE}, 1, 0)) AS has_late_status, min(row_no) FILTER (WHERE {IS_LATE}) AS first_late_row_no
    FROM bureau_balance WHERE sk_id_bureau IS NOT NULL GROUP BY sk_id_bureau"""

RUNNING_BLENDS = f"SELECT run_id, sk_id_curr, n_folds, blend, n_folds = 5 AS is_complete FROM ({MEAN_BLENDS})"

SEARCH_STATUS = f"""
    SELECT * EXCLUDE (trial_no) FROM ({RUNNING_BEST_TRIALS})
    QUALIFY trial_no = max(trial_no) OVER (PARTITION BY search_id)"""

TEST_FEATURES = f"SELECT * EXCLUDE (data_set, target) FROM ({FEATURE_MATRIX}) WHERE data_set = 'test'"
