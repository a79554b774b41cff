-- Sorted distinct raw values of each impacts panel column over latest saves.
WITH ev AS (
  SELECT event_id, body_actor_account_name AS user_business_key, request_time_time,
         body_result_extensions_submission_id AS submission_id,
         body_result_extensions_left_transferred_energy AS left_transferred_energy, body_result_extensions_left_gas AS left_gas, body_result_extensions_left_human_factor AS left_human_factor, body_result_extensions_left_temperature AS left_temperature, body_result_extensions_left_absorbed_energy AS left_absorbed_energy, body_result_extensions_left_ice AS left_ice, body_result_extensions_right_transferred_energy AS right_transferred_energy, body_result_extensions_right_gas AS right_gas, body_result_extensions_right_human_factor AS right_human_factor, body_result_extensions_right_temperature AS right_temperature, body_result_extensions_right_absorbed_energy AS right_absorbed_energy, body_result_extensions_right_ice AS right_ice
  FROM impact_events
  WHERE body_actor_account_name IS NOT NULL AND request_time_time IS NOT NULL
),
latest AS (SELECT * FROM ev QUALIFY request_time_time = max(request_time_time) OVER (PARTITION BY user_business_key)),
vals AS (SELECT DISTINCT * FROM (
  SELECT 'left_transferred_energy' AS feature, left_transferred_energy AS value FROM latest
  UNION ALL SELECT 'left_gas' AS feature, left_gas AS value FROM latest
  UNION ALL SELECT 'left_human_factor' AS feature, left_human_factor AS value FROM latest
  UNION ALL SELECT 'left_temperature' AS feature, left_temperature AS value FROM latest
  UNION ALL SELECT 'left_absorbed_energy' AS feature, left_absorbed_energy AS value FROM latest
  UNION ALL SELECT 'left_ice' AS feature, left_ice AS value FROM latest
  UNION ALL SELECT 'right_transferred_energy' AS feature, right_transferred_energy AS value FROM latest
  UNION ALL SELECT 'right_gas' AS feature, right_gas AS value FROM latest
  UNION ALL SELECT 'right_human_factor' AS feature, right_human_factor AS value FROM latest
  UNION ALL SELECT 'right_temperature' AS feature, right_temperature AS value FROM latest
  UNION ALL SELECT 'right_absorbed_energy' AS feature, right_absorbed_energy AS value FROM latest
  UNION ALL SELECT 'right_ice' AS feature, right_ice AS value FROM latest
) WHERE value IS NOT NULL)
SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value::BLOB) - 1)::INT AS level_index FROM vals
