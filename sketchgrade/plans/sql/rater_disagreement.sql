-- Accounts whose raters gave different verdicts on one item.
WITH rec AS (SELECT DISTINCT * FROM annotations WHERE CASE WHEN json_valid(label_json) THEN json_type(label_json) = 'OBJECT' ELSE false END),
r AS (SELECT task, string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS user_business_key, annotation_id, label_json FROM rec),
kv AS (SELECT task, user_business_key, annotation_id, label_json, unnest(json_keys(label_json)) AS item
       FROM r WHERE user_business_key IS NOT NULL),
v AS (SELECT task, user_business_key, annotation_id, item,
             json_extract_string(label_json, '$."' || item || '"') AS verdict FROM kv)
SELECT task, user_business_key, item, list_sort(list(DISTINCT verdict)) AS verdicts,
       count(DISTINCT annotation_id) AS n_records
FROM v WHERE verdict IS NOT NULL GROUP BY ALL HAVING count(DISTINCT verdict) >= 2
