-- Rubric check verdicts of every latest impacts save.
WITH ev AS (
  SELECT event_id, body_actor_account_name AS user_business_key, request_time_time,
         body_result_extensions_submission_id AS submission_id,
         body_result_extensions_left_transferred_energy AS left_transferred_energy, body_result_extensions_left_gas AS left_gas, body_result_extensions_left_human_factor AS left_human_factor, body_result_extensions_left_temperature AS left_temperature, body_result_extensions_left_absorbed_energy AS left_absorbed_energy, body_result_extensions_left_ice AS left_ice, body_result_extensions_right_transferred_energy AS right_transferred_energy, body_result_extensions_right_gas AS right_gas, body_result_extensions_right_human_factor AS right_human_factor, body_result_extensions_right_temperature AS right_temperature, body_result_extensions_right_absorbed_energy AS right_absorbed_energy, body_result_extensions_right_ice AS right_ice
  FROM impact_events
  WHERE body_actor_account_name IS NOT NULL AND request_time_time IS NOT NULL
),
latest AS (SELECT * FROM ev QUALIFY request_time_time = max(request_time_time) OVER (PARTITION BY user_business_key)),
decoded AS (
  SELECT event_id, user_business_key, submission_id, request_time_time,
         left_transferred_energy,
         CASE WHEN (regexp_replace(left_gas, '_high|_medium|_low', '')) IS NULL THEN '0' WHEN (regexp_replace(left_gas, '_high|_medium|_low', '')) = 'low' THEN '1' WHEN (regexp_replace(left_gas, '_high|_medium|_low', '')) = 'medium' THEN '2' WHEN (regexp_replace(left_gas, '_high|_medium|_low', '')) = 'high' THEN '3' ELSE (regexp_replace(left_gas, '_high|_medium|_low', '')) END AS left_gas_raw,
         CASE WHEN (nullif(regexp_extract(left_gas, 'high|medium|low'), '')) IS NULL THEN '0' WHEN (nullif(regexp_extract(left_gas, 'high|medium|low'), '')) = 'low' THEN '1' WHEN (nullif(regexp_extract(left_gas, 'high|medium|low'), '')) = 'medium' THEN '2' WHEN (nullif(regexp_extract(left_gas, 'high|medium|low'), '')) = 'high' THEN '3' ELSE (nullif(regexp_extract(left_gas, 'high|medium|low'), '')) END AS left_gas_level,
         CASE WHEN (regexp_replace(left_human_factor, '_high|_medium|_low', '')) IS NULL THEN '0' WHEN (regexp_replace(left_human_factor, '_high|_medium|_low', '')) = 'low' THEN '1' WHEN (regexp_replace(left_human_factor, '_high|_medium|_low', '')) = 'medium' THEN '2' WHEN (regexp_replace(left_human_factor, '_high|_medium|_low', '')) = 'high' THEN '3' ELSE (regexp_replace(left_human_factor, '_high|_medium|_low', '')) END AS left_human_factor_raw,
         CASE WHEN (nullif(regexp_extract(left_human_factor, 'high|medium|low'), '')) IS NULL THEN '0' WHEN (nullif(regexp_extract(left_human_factor, 'high|medium|low'), '')) = 'low' THEN '1' WHEN (nullif(regexp_extract(left_human_factor, 'high|medium|low'), '')) = 'medium' THEN '2' WHEN (nullif(regexp_extract(left_human_factor, 'high|medium|low'), '')) = 'high' THEN '3' ELSE (nullif(regexp_extract(left_human_factor, 'high|medium|low'), '')) END AS left_human_factor_level,
         CASE WHEN (regexp_replace(left_temperature, 'temperature_', '')) IS NULL THEN '0' WHEN (regexp_replace(left_temperature, 'temperature_', '')) = 'low' THEN '1' WHEN (regexp_replace(left_temperature, 'temperature_', '')) = 'medium' THEN '2' WHEN (regexp_replace(left_temperature, 'temperature_', '')) = 'high' THEN '3' ELSE (regexp_replace(left_temperature, 'temperature_', '')) END AS left_temperature,
         CASE WHEN (regexp_replace(left_absorbed_energy, 'absorbed_energy_', '')) IS NULL THEN '0' WHEN (regexp_replace(left_absorbed_energy, 'absorbed_energy_', '')) = 'low' THEN '1' WHEN (regexp_replace(left_absorbed_energy, 'absorbed_energy_', '')) = 'medium' THEN '2' WHEN (regexp_replace(left_absorbed_energy, 'absorbed_energy_', '')) = 'high' THEN '3' ELSE (regexp_replace(left_absorbed_energy, 'absorbed_energy_', '')) END AS left_absorbed_energy,
         CASE WHEN (regexp_replace(left_ice, 'ice_', '')) IS NULL THEN '0' WHEN (regexp_replace(left_ice, 'ice_', '')) = 'low' THEN '1' WHEN (regexp_replace(left_ice, 'ice_', '')) = 'medium' THEN '2' WHEN (regexp_replace(left_ice, 'ice_', '')) = 'high' THEN '3' ELSE (regexp_replace(left_ice, 'ice_', '')) END AS left_ice,
         right_transferred_energy,
         CASE WHEN (regexp_replace(right_gas, '_high|_medium|_low', '')) IS NULL THEN '0' WHEN (regexp_replace(right_gas, '_high|_medium|_low', '')) = 'low' THEN '1' WHEN (regexp_replace(right_gas, '_high|_medium|_low', '')) = 'medium' THEN '2' WHEN (regexp_replace(right_gas, '_high|_medium|_low', '')) = 'high' THEN '3' ELSE (regexp_replace(right_gas, '_high|_medium|_low', '')) END AS right_gas_raw,
         CASE WHEN (nullif(regexp_extract(right_gas, 'high|medium|low'), '')) IS NULL THEN '0' WHEN (nullif(regexp_extract(right_gas, 'high|medium|low'), '')) = 'low' THEN '1' WHEN (nullif(regexp_extract(right_gas, 'high|medium|low'), '')) = 'medium' THEN '2' WHEN (nullif(regexp_extract(right_gas, 'high|medium|low'), '')) = 'high' THEN '3' ELSE (nullif(regexp_extract(right_gas, 'high|medium|low'), '')) END AS right_gas_level,
         CASE WHEN (regexp_replace(right_human_factor, '_high|_medium|_low', '')) IS NULL THEN '0' WHEN (regexp_replace(right_human_factor, '_high|_medium|_low', '')) = 'low' THEN '1' WHEN (regexp_replace(right_human_factor, '_high|_medium|_low', '')) = 'medium' THEN '2' WHEN (regexp_replace(right_human_factor, '_high|_medium|_low', '')) = 'high' THEN '3' ELSE (regexp_replace(right_human_factor, '_high|_medium|_low', '')) END AS right_human_factor_raw,
         CASE WHEN (nullif(regexp_extract(right_human_factor, 'high|medium|low'), '')) IS NULL THEN '0' WHEN (nullif(regexp_extract(right_human_factor, 'high|medium|low'), '')) = 'low' THEN '1' WHEN (nullif(regexp_extract(right_human_factor, 'high|medium|low'), '')) = 'medium' THEN '2' WHEN (nullif(regexp_extract(right_human_factor, 'high|medium|low'), '')) = 'high' THEN '3' ELSE (nullif(regexp_extract(right_human_factor, 'high|medium|low'), '')) END AS right_human_factor_level,
         CASE WHEN (regexp_replace(right_temperature, 'temperature_', '')) IS NULL THEN '0' WHEN (regexp_replace(right_temperature, 'temperature_', '')) = 'low' THEN '1' WHEN (regexp_replace(right_temperature, 'temperature_', '')) = 'medium' THEN '2' WHEN (regexp_replace(right_temperature, 'temperature_', '')) = 'high' THEN '3' ELSE (regexp_replace(right_temperature, 'temperature_', '')) END AS right_temperature,
         CASE WHEN (regexp_replace(right_absorbed_energy, 'absorbed_energy_', '')) IS NULL THEN '0' WHEN (regexp_replace(right_absorbed_energy, 'absorbed_energy_', '')) = 'low' THEN '1' WHEN (regexp_replace(right_absorbed_energy, 'absorbed_energy_', '')) = 'medium' THEN '2' WHEN (regexp_replace(right_absorbed_energy, 'absorbed_energy_', '')) = 'high' THEN '3' ELSE (regexp_replace(right_absorbed_energy, 'absorbed_energy_', '')) END AS right_absorbed_energy,
         CASE WHEN (regexp_replace(right_ice, 'ice_', '')) IS NULL THEN '0' WHEN (regexp_replace(right_ice, 'ice_', '')) = 'low' THEN '1' WHEN (regexp_replace(right_ice, 'ice_', '')) = 'medium' THEN '2' WHEN (regexp_replace(right_ice, 'ice_', '')) = 'high' THEN '3' ELSE (regexp_replace(right_ice, 'ice_', '')) END AS right_ice
  FROM latest
),
feat AS (
  SELECT *,
         CASE WHEN left_gas_raw = '0' THEN right_gas_raw ELSE left_gas_raw END AS left_gas,
         CASE WHEN right_gas_raw = '0' THEN left_gas_raw ELSE right_gas_raw END AS right_gas,
         CASE WHEN left_human_factor_raw = '0' THEN right_human_factor_raw ELSE left_human_factor_raw END AS left_human_factor,
         CASE WHEN right_human_factor_raw = '0' THEN left_human_factor_raw ELSE right_human_factor_raw END AS right_human_factor
  FROM decoded
),
checks AS (
  SELECT *,
    CASE WHEN left_transferred_energy IN ('more_energy_out', 'equal_energy_in') AND right_transferred_energy = 'more_energy_in'
         THEN 'accept' ELSE 'reject' END AS transfer_correct,
    CASE WHEN left_temperature > '0' AND left_temperature < right_temperature THEN 'accept' ELSE 'reject' END AS temperature_correct,
    CASE WHEN left_absorbed_energy < right_absorbed_energy THEN 'accept' ELSE 'reject' END AS absorption_correct,
    CASE WHEN left_ice > right_ice OR (left_ice = '0' AND right_ice = '0') THEN 'accept' ELSE 'reject' END AS ice_correct,
    CASE WHEN left_gas = right_gas AND left_gas_level < right_gas_level THEN 'accept' ELSE 'reject' END AS molecule_concentration_correct,
    CASE WHEN left_human_factor = right_human_factor AND (
              (left_human_factor IN ('combustion', 'livestock') AND left_human_factor_level < right_human_factor_level)
           OR (left_human_factor IN ('forest_cover', 'gas_capture') AND left_human_factor_level > right_human_factor_level))
         THEN 'accept' ELSE 'reject' END AS human_activity_concentration_correct,
    CASE WHEN left_human_factor = right_human_factor AND left_gas = right_gas AND (left_human_factor, left_gas) IN (
              ('combustion', 'carbon_dioxide'), ('forest_cover', 'carbon_dioxide'), ('livestock', 'methane'),
              ('gas_capture', 'carbon_dioxide'), ('gas_capture', 'methane'))
         THEN 'accept' ELSE 'reject' END AS human_activity_molecule_correct
  FROM feat
),
scored AS (
  SELECT *,
    (transfer_correct = 'accept')::INT + (temperature_correct = 'accept')::INT + (absorption_correct = 'accept')::INT
    + (ice_correct = 'accept')::INT + (molecule_concentration_correct = 'accept')::INT
    + (human_activity_concentration_correct = 'accept')::INT + (human_activity_molecule_correct = 'accept')::INT AS n_accepted
  FROM checks
)
SELECT event_id, human_activity_concentration_correct FROM scored
