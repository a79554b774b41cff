-- Students with work, with labels, with both and on one side only, per task.
WITH worked AS (
  SELECT DISTINCT 'molecule' AS task, user_business_key AS account FROM molecule_events WHERE user_business_key IS NOT NULL
  UNION SELECT DISTINCT 'impacts', body_actor_account_name FROM impact_events WHERE body_actor_account_name IS NOT NULL
  UNION SELECT DISTINCT 'system', body_actor_account_name FROM canvas_events
        WHERE body_result_extensions_panel = 'right' AND body_actor_account_name IS NOT NULL
),
lab AS (
  SELECT DISTINCT task, account FROM (
    SELECT task, string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS account FROM annotations WHERE json_valid(label_json)
  ) WHERE account IS NOT NULL
)
SELECT coalesce(w.task, l.task) AS task,
       count(w.account) AS n_with_events, count(l.account) AS n_labelled,
       count(*) FILTER (WHERE w.account IS NOT NULL AND l.account IS NOT NULL) AS n_both,
       count(*) FILTER (WHERE w.account IS NULL) AS n_labels_only,
       count(*) FILTER (WHERE l.account IS NULL) AS n_events_only
FROM worked w FULL JOIN lab l ON w.task = l.task AND w.account = l.account
GROUP BY 1
