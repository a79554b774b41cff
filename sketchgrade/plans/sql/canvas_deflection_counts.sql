-- Up-pointing arrows with a head in a correct cluster, per latest submission.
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
pts AS (SELECT *, row_number() OVER () AS pid FROM points),
pairs AS (
  SELECT p.pid, q.pid AS qid FROM pts p JOIN pts q
    ON p.user_business_key = q.user_business_key AND p.submission_id IS NOT DISTINCT FROM q.submission_id
   AND (p.pid = q.pid OR round_even(sqrt((p.x_axis - q.x_axis) ^ 2 + (p.y_axis - q.y_axis) ^ 2), 1) < 50)
),
nb AS (SELECT pid, list_sort(list(qid)) AS nbrs, count(*) AS k FROM pairs GROUP BY pid),
member AS (SELECT p.*, nb.nbrs, nb.k FROM pts p JOIN nb USING (pid)),
grp AS (
  SELECT user_business_key, submission_id, nbrs, count(*) AS n_members,
         count(*) FILTER (WHERE item = 'head') AS nh, count(*) FILTER (WHERE item = 'tail') AS nt,
         count(*) FILTER (WHERE item = 'molecule') AS nm,
         max(CASE WHEN regexp_matches(object_id, 'carbon_dioxide|methane') THEN 1 ELSE 0 END) AS cm,
         count(*) FILTER (WHERE item = 'head' AND y_axis > greatest(coalesce(obj_tail_y, 0), 0)) AS n_up
  FROM member GROUP BY ALL
),
flags AS (
  SELECT *, (nh >= 1 AND nt >= 1 AND nm >= 1 AND coalesce(cm, 0) >= 1) AS htm, (nh >= 1 AND nt >= 1 AND nm = 0) AS ht FROM grp
),
structure AS (
  SELECT user_business_key, submission_id,
         count(*) FILTER (WHERE htm) AS n_htm, count(*) FILTER (WHERE ht) AS n_ht,
         coalesce(sum(n_up) FILTER (WHERE htm), 0) AS n_htm_ht_diff_pos
  FROM flags GROUP BY ALL
),
direction AS (
  SELECT user_business_key, submission_id,
         count(*) FILTER (WHERE (617 - head_y) - (617 - tail_y) > 0) AS n_ht_diff_pos,
         count(*) FILTER (WHERE (617 - head_y) - (617 - tail_y) < 0) AS n_ht_diff_neg
  FROM objects GROUP BY ALL
),
features AS (
  SELECT s.user_business_key, s.submission_id,
         coalesce(st.n_htm, 0) AS n_htm, coalesce(st.n_ht, 0) AS n_ht,
         (coalesce(st.n_htm, 0) > 0)::INT AS has_htm, (coalesce(st.n_ht, 0) > 0)::INT AS has_ht,
         coalesce(st.n_htm_ht_diff_pos, 0) AS n_htm_ht_diff_pos,
         (coalesce(st.n_htm_ht_diff_pos, 0) > 0)::INT AS has_htm_ht_diff_pos,
         coalesce(d.n_ht_diff_pos, 0) AS n_ht_diff_pos, coalesce(d.n_ht_diff_neg, 0) AS n_ht_diff_neg
  FROM subs s
  LEFT JOIN structure st ON s.user_business_key = st.user_business_key AND s.submission_id IS NOT DISTINCT FROM st.submission_id
  LEFT JOIN direction d ON s.user_business_key = d.user_business_key AND s.submission_id IS NOT DISTINCT FROM d.submission_id
),
verdicts AS (
  SELECT user_business_key, submission_id,
         CASE WHEN has_htm_ht_diff_pos = 1 AND n_ht_diff_neg >= 1 THEN 'accept' ELSE 'reject' END AS verdict
  FROM features
)
SELECT user_business_key, submission_id, n_htm_ht_diff_pos, has_htm_ht_diff_pos FROM features
