-- Spread of each latest submission's points.
WITH rows AS (
  SELECT body_actor_account_name AS user_business_key,
         body_result_extensions_submission_id AS submission_id, request_time,
         body_result_extensions_object_id AS object_id,
         body_result_extensions_head_x AS head_x, body_result_extensions_head_y AS head_y, body_result_extensions_tail_x AS tail_x, body_result_extensions_tail_y AS tail_y,
         body_result_extensions_molecule_x AS molecule_x, body_result_extensions_molecule_y AS molecule_y,
         CASE
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN try_strptime(request_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
             THEN try_strptime(request_time, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])
         END AS ts
  FROM canvas_events
  WHERE body_result_extensions_panel = 'right'
),
ends AS (
  SELECT user_business_key, submission_id, max(ts) AS end_time, count(*) AS n_rows
  FROM rows WHERE user_business_key IS NOT NULL
  GROUP BY ALL HAVING max(ts) IS NOT NULL
),
latest AS (
  SELECT e.* FROM ends e
  JOIN (SELECT user_business_key, max(end_time) AS best FROM ends GROUP BY ALL) b
    ON e.user_business_key = b.user_business_key AND e.end_time = b.best
),
objects AS (
  SELECT DISTINCT r.user_business_key, r.submission_id, r.request_time, r.object_id,
         r.head_x, r.head_y, r.tail_x, r.tail_y, r.molecule_x, r.molecule_y
  FROM rows r
  JOIN latest l ON r.user_business_key = l.user_business_key
               AND r.submission_id IS NOT DISTINCT FROM l.submission_id
),
subs AS (SELECT DISTINCT user_business_key, submission_id FROM objects),
numbered AS (SELECT *, row_number() OVER () AS obj FROM objects),
points AS (
  SELECT user_business_key, submission_id, request_time, object_id, obj, item, x_axis, y_axis,
         617 - tail_y AS obj_tail_y
  FROM (
    SELECT *, 'head' AS item, head_x - 385 AS x_axis, 617 - head_y AS y_axis FROM numbered
    UNION ALL SELECT *, 'tail', tail_x - 385, 617 - tail_y FROM numbered
    UNION ALL SELECT *, 'molecule', molecule_x - 385, 617 - molecule_y FROM numbered
  ) WHERE x_axis IS NOT NULL OR y_axis IS NOT NULL
),
s AS (
  SELECT user_business_key, submission_id, count(*) AS n, count(DISTINCT item) AS n_item,
         min(x_axis) AS min_x, max(x_axis) AS max_x, avg(x_axis) AS mean_x,
         min(y_axis) AS min_y, max(y_axis) AS max_y, avg(y_axis) AS mean_y
  FROM points GROUP BY ALL
)
SELECT *, max_x - min_x AS x_range, max_y - min_y AS y_range,
       sqrt(max_x ^ 2 + max_y ^ 2) AS c_max, sqrt(mean_x ^ 2 + mean_y ^ 2) AS c_mean
FROM s
