-- Distinct impacts-task label rows with a transfer answer; ignore merged into reject.
WITH labels AS (
  SELECT DISTINCT user_business_key, agreement,
       CASE WHEN transfer = 'ignore' THEN 'reject' ELSE transfer END AS transfer,
       CASE WHEN temperature = 'ignore' THEN 'reject' ELSE temperature END AS temperature,
       CASE WHEN absorption = 'ignore' THEN 'reject' ELSE absorption END AS absorption,
       CASE WHEN ice = 'ignore' THEN 'reject' ELSE ice END AS ice,
       CASE WHEN human_activity_molecule = 'ignore' THEN 'reject' ELSE human_activity_molecule END AS human_activity_molecule,
       CASE WHEN molecule_concentration = 'ignore' THEN 'reject' ELSE molecule_concentration END AS molecule_concentration,
       CASE WHEN human_activity_concentration = 'ignore' THEN 'reject' ELSE human_activity_concentration END AS human_activity_concentration
  FROM (
    SELECT string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS user_business_key, agreement,
         json_extract_string(label_json, '$."transfer"') AS transfer,
         json_extract_string(label_json, '$."temperature"') AS temperature,
         json_extract_string(label_json, '$."absorption"') AS absorption,
         json_extract_string(label_json, '$."ice"') AS ice,
         json_extract_string(label_json, '$."human_activity_+_molecule"') AS human_activity_molecule,
         json_extract_string(label_json, '$."molecule_concentration"') AS molecule_concentration,
         json_extract_string(label_json, '$."human_activity_concentration"') AS human_activity_concentration
    FROM (SELECT DISTINCT * FROM annotations WHERE task = 'impacts' AND json_valid(label_json))
  ) WHERE transfer IS NOT NULL
)
SELECT * FROM labels
