-- Events and distinct active students per task and UTC day.
WITH canvas AS (
  SELECT DISTINCT ON (event_id) event_id, body_actor_account_name AS account, CASE
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN try_strptime(request_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
             THEN try_strptime(request_time, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])
         END AS ts FROM canvas_events
),
acts AS (
  SELECT 'system' AS task, account, ts FROM canvas
  UNION ALL SELECT 'impacts', body_actor_account_name, request_time_time::TIMESTAMP FROM impact_events
  UNION ALL SELECT 'molecule', user_business_key, request_time::TIMESTAMP FROM molecule_events
)
SELECT task, ts::DATE AS day, count(*) AS n_events, count(DISTINCT account) AS n_students
FROM acts WHERE ts IS NOT NULL GROUP BY ALL
