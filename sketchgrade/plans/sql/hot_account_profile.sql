-- The 20 accounts with the most canvas rows (ties kept) and their share of all rows.
WITH per AS (
  SELECT body_actor_account_name AS user_business_key, count(*) AS n_rows,
         count(DISTINCT body_result_extensions_submission_id) AS n_submissions
  FROM canvas_events GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (ORDER BY n_rows DESC) AS r FROM per)
SELECT user_business_key, n_rows, n_submissions, n_rows / (SELECT count(*) FROM canvas_events)::DOUBLE AS share
FROM ranked WHERE r <= 20
