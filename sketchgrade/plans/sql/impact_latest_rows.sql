-- Rows at each student's latest impacts save time, ties kept.
WITH ev AS (
  SELECT event_id, body_actor_account_name AS user_business_key, request_time_time,
         body_result_extensions_submission_id AS submission_id,
         body_result_extensions_left_transferred_energy AS left_transferred_energy, body_result_extensions_left_gas AS left_gas, body_result_extensions_left_human_factor AS left_human_factor, body_result_extensions_left_temperature AS left_temperature, body_result_extensions_left_absorbed_energy AS left_absorbed_energy, body_result_extensions_left_ice AS left_ice, body_result_extensions_right_transferred_energy AS right_transferred_energy, body_result_extensions_right_gas AS right_gas, body_result_extensions_right_human_factor AS right_human_factor, body_result_extensions_right_temperature AS right_temperature, body_result_extensions_right_absorbed_energy AS right_absorbed_energy, body_result_extensions_right_ice AS right_ice
  FROM impact_events
  WHERE body_actor_account_name IS NOT NULL AND request_time_time IS NOT NULL
),
latest AS (SELECT * FROM ev QUALIFY request_time_time = max(request_time_time) OVER (PARTITION BY user_business_key))
SELECT event_id, user_business_key, submission_id, request_time_time AS request_time FROM latest
