-- Records, skips, unreadable records and mean agreement per task and rater.
SELECT task, reviewed_by, count(*) AS n_records,
       count(*) FILTER (WHERE CASE WHEN json_valid(label_json) THEN json_type(label_json) = 'VARCHAR' AND json_extract_string(label_json, '$') = 'Skip' ELSE false END) AS n_skip,
       count(*) FILTER (WHERE NOT json_valid(label_json)) AS n_invalid,
       avg(agreement) AS mean_agreement
FROM (SELECT DISTINCT * FROM annotations) GROUP BY ALL
