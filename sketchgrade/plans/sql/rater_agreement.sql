-- Fleiss' kappa of the raters per task and item: agreeing rating pairs within an account against pooled verdict shares.
WITH rec AS (SELECT DISTINCT * FROM annotations WHERE CASE WHEN json_valid(label_json) THEN json_type(label_json) = 'OBJECT' ELSE false END),
r AS (SELECT task, string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS user_business_key, annotation_id, label_json FROM rec),
kv AS (SELECT task, user_business_key, annotation_id, label_json, unnest(json_keys(label_json)) AS item
       FROM r WHERE user_business_key IS NOT NULL),
v AS (SELECT task, user_business_key, item,
             json_extract_string(label_json, '$."' || item || '"') AS verdict FROM kv),
cells AS (SELECT task, item, user_business_key, verdict, count(*) AS n_j FROM v WHERE verdict IS NOT NULL GROUP BY ALL),
acc AS (SELECT task, item, user_business_key, sum(n_j) AS n, sum(n_j * (n_j - 1)) AS agreeing_pairs
        FROM cells GROUP BY ALL HAVING sum(n_j) >= 2),
obs AS (SELECT task, item, count(*) AS n_accounts, sum(n) AS n_ratings,
               avg(agreeing_pairs / (n * (n - 1))) AS observed_agreement FROM acc GROUP BY ALL),
pooled AS (SELECT c.task, c.item, c.verdict, sum(c.n_j) AS n_v
           FROM cells c JOIN acc a USING (task, item, user_business_key) GROUP BY ALL),
expct AS (SELECT task, item, count(*) AS n_verdicts, sum(n_v * n_v) / pow(sum(n_v), 2) AS expected_agreement
          FROM pooled GROUP BY ALL)
SELECT task, item, n_accounts, n_ratings, n_verdicts, observed_agreement, expected_agreement,
       CASE WHEN expected_agreement < 1
            THEN (observed_agreement - expected_agreement) / (1 - expected_agreement) END AS kappa
FROM obs JOIN expct USING (task, item)
