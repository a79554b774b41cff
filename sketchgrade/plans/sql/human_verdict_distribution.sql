-- Verdict counts per task and item over distinct readable answer objects.
WITH rec AS (SELECT DISTINCT * FROM annotations WHERE CASE WHEN json_valid(label_json) THEN json_type(label_json) = 'OBJECT' ELSE false END),
kv AS (SELECT task, annotation_id, label_json, unnest(json_keys(label_json)) AS item FROM rec)
SELECT task, item, json_extract_string(label_json, '$."' || item || '"') AS verdict, count(*) AS n
FROM kv GROUP BY ALL
