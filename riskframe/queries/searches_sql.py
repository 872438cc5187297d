"""DuckDB reference SQL for the queries in :mod:`riskframe.queries.searches`."""

from riskframe.learning.search import SEARCH_SPACE
from riskframe.queries.sql_parts import format_list

TRIAL_RESULTS = f"""
    WITH trials AS (SELECT DISTINCT * FROM search_trials),
    counting AS (
        SELECT search_id, trial_no, fold, f.n_rows, f.auc,
               sum(f.n_rows * f.auc) OVER trial / sum(f.n_rows) OVER trial AS mean
        FROM (SELECT search_id, trial_no, unnest(folds) AS f, generate_subscripts(folds, 1) - 1 AS fold FROM trials)
        WHERE f.n_rows > 0 AND NOT isnan(f.auc)
        WINDOW trial AS (PARTITION BY search_id, trial_no)
    ),
    scores AS (
        SELECT search_id, trial_no, {format_list("01234", "max(auc) FILTER (WHERE fold = {0}) AS auc_{0}")},
               CAST(count(*) AS INTEGER) AS n_folds, max(mean) AS score,
               if(min(auc) = max(auc), 0, sqrt(sum(n_rows * pow(auc - mean, 2)) / sum(n_rows))) AS score_std,
               CAST(rank() OVER (PARTITION BY search_id ORDER BY round(max(mean), 9) DESC) AS INTEGER) AS place
        FROM counting GROUP BY search_id, trial_no
    )
    SELECT search_id, trial_no, {", ".join(SEARCH_SPACE)}, {format_list("01234", "auc_{0}")},
           coalesce(n_folds, 0) AS n_folds, score, score_std, place
    FROM trials LEFT JOIN scores USING (search_id, trial_no)"""

RUNNING_BEST_TRIALS = f"""
    WITH results AS ({TRIAL_RESULTS})
    SELECT now.search_id, now.trial_no, n_trials, best.trial_no AS best_trial_no, best.score AS best_score,
           {format_list(SEARCH_SPACE, "best.{0}")}
    FROM (
        SELECT search_id, trial_no, CAST(count(*) OVER so_far AS INTEGER) AS n_trials,
               min(if(place IS NULL, NULL, [place, trial_no])) OVER so_far AS leader
        FROM results WINDOW so_far AS (PARTITION BY search_id ORDER BY trial_no)
    ) now
    LEFT JOIN results best ON best.search_id = now.search_id AND best.trial_no = leader[2]"""
