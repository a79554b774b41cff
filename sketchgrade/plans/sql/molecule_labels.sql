-- Distinct molecule-task label rows with four answers, agreement and keys.
WITH labels AS (
  SELECT DISTINCT external_id, string_split(external_id, '_')[1] AS activity_business_key, string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS user_business_key, agreement,
         json_extract_string(label_json, '$."molecule"') AS molecule, json_extract_string(label_json, '$."concentration"') AS concentration, json_extract_string(label_json, '$."absorption"') AS absorption, json_extract_string(label_json, '$."transfer"') AS transfer
  FROM (SELECT DISTINCT * FROM annotations WHERE task = 'molecule' AND json_valid(label_json))
)
SELECT * FROM labels
