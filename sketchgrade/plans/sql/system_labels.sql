-- Distinct system-task label rows: two answers and the keys of the external id.
SELECT DISTINCT external_id,
       json_extract_string(label_json, '$."absorption_&_emission_"') AS absorption_and_emission,
       json_extract_string(label_json, '$."deflection"') AS deflection,
       string_split(external_id, '_')[1] AS activity_business_key,
       string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS user_business_key
FROM (SELECT DISTINCT * FROM annotations WHERE task = 'system' AND json_valid(label_json))
