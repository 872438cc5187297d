"""DuckDB reference SQL for the queries in :mod:`riskframe.queries.updates`, computed as a full rebuild."""

from riskframe.queries.histories_sql import (
    CARD_FEATURES,
    bureau_features_sql,
    aggregate_by_applicant,
)
from riskframe.queries.inputs_sql import VALIDATED_LINES

MERGED_CREDITS = f"""
    WITH reports AS (
        SELECT * EXCLUDE (row_no, file_name, verdict) FROM ({VALIDATED_LINES}) WHERE verdict = 'ok'
        QUALIFY row_no = max(row_no) OVER (PARTITION BY sk_id_bureau)
    )
    SELECT *, if(sk_id_bureau IN (SELECT sk_id_bureau FROM bureau), 'updated', 'inserted') AS origin FROM reports
    UNION ALL
    SELECT * EXCLUDE (row_no), 'kept' FROM bureau ANTI JOIN reports USING (sk_id_bureau)"""

REFRESHED_BUREAU_FEATURES = f"""
    WITH merged AS ({MERGED_CREDITS}),
    reported AS (FROM merged WHERE origin <> 'kept'),
    owners AS (
        SELECT sk_id_curr FROM reported UNION SELECT sk_id_curr FROM bureau SEMI JOIN reported USING (sk_id_bureau)
    )
    SELECT *, coalesce(sk_id_curr IN (FROM owners), false) AS refreshed FROM ({bureau_features_sql("merged")})"""

_LAST_BATCH = (
    "max(least(greatest(coalesce(months_balance, -4), -4), -1) + 4) AS last_batch"
)

REFRESHED_CARD_FEATURES = f"""
    SELECT * FROM ({CARD_FEATURES}) JOIN ({aggregate_by_applicant("credit_card_balance", _LAST_BATCH)}) USING (sk_id_curr)"""
