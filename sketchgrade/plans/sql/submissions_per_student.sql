-- Students per number of submissions, for the impacts and system tasks.
WITH rows_ AS (
  SELECT 'system' AS task, body_actor_account_name AS account, body_result_extensions_submission_id AS submission
  FROM canvas_events WHERE body_result_extensions_panel = 'right'
  UNION ALL SELECT 'impacts', body_actor_account_name, body_result_extensions_submission_id FROM impact_events
),
per AS (SELECT task, account, count(DISTINCT submission) AS n_submissions FROM rows_ WHERE account IS NOT NULL GROUP BY ALL)
SELECT task, n_submissions, count(*) AS n_students FROM per GROUP BY ALL
