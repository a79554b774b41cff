-- Editing session of each system submission.
WITH ev AS (
  SELECT DISTINCT ON (event_id) body_actor_account_name AS user_business_key, body_result_extensions_submission_id AS submission_id,
         body_result_extensions_object_id AS object_id, body_result_extensions_panel AS panel, CASE
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN try_strptime(request_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
             THEN try_strptime(request_time, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])
         END AS ts
  FROM canvas_events
),
s AS (
  SELECT user_business_key, submission_id, min(ts) AS first_time, max(ts) AS last_time,
         count(DISTINCT ts) AS n_saves, count(*) AS n_rows, count(DISTINCT object_id) AS n_objects
  FROM ev WHERE panel = 'right' AND user_business_key IS NOT NULL GROUP BY ALL
)
SELECT user_business_key, submission_id, first_time, last_time,
       (epoch_us(last_time) - epoch_us(first_time)) / 1e6 AS duration_seconds, n_saves, n_rows, n_objects
FROM s WHERE last_time IS NOT NULL
