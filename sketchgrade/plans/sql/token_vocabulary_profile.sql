-- Value counts of every impacts panel column with a vocabulary flag.
SELECT "column", value, count(*) AS n, in_vocabulary FROM (
  SELECT 'left_transferred_energy' AS "column", body_result_extensions_left_transferred_energy AS value, (body_result_extensions_left_transferred_energy IS NULL OR body_result_extensions_left_transferred_energy IN ('more_energy_in', 'equal_energy_in', 'more_energy_out')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'left_gas' AS "column", body_result_extensions_left_gas AS value, (body_result_extensions_left_gas IS NULL OR body_result_extensions_left_gas IN ('carbon_dioxide_low', 'carbon_dioxide_medium', 'carbon_dioxide_high', 'methane_low', 'methane_medium', 'methane_high', 'nitrogen_dioxide_low', 'nitrogen_dioxide_medium', 'nitrogen_dioxide_high', 'sulfur_dioxide_low', 'sulfur_dioxide_medium', 'sulfur_dioxide_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'left_human_factor' AS "column", body_result_extensions_left_human_factor AS value, (body_result_extensions_left_human_factor IS NULL OR body_result_extensions_left_human_factor IN ('combustion_low', 'combustion_medium', 'combustion_high', 'livestock_low', 'livestock_medium', 'livestock_high', 'forest_cover_low', 'forest_cover_medium', 'forest_cover_high', 'gas_capture_low', 'gas_capture_medium', 'gas_capture_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'left_temperature' AS "column", body_result_extensions_left_temperature AS value, (body_result_extensions_left_temperature IS NULL OR body_result_extensions_left_temperature IN ('temperature_low', 'temperature_medium', 'temperature_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'left_absorbed_energy' AS "column", body_result_extensions_left_absorbed_energy AS value, (body_result_extensions_left_absorbed_energy IS NULL OR body_result_extensions_left_absorbed_energy IN ('absorbed_energy_low', 'absorbed_energy_medium', 'absorbed_energy_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'left_ice' AS "column", body_result_extensions_left_ice AS value, (body_result_extensions_left_ice IS NULL OR body_result_extensions_left_ice IN ('ice_low', 'ice_medium', 'ice_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'right_transferred_energy' AS "column", body_result_extensions_right_transferred_energy AS value, (body_result_extensions_right_transferred_energy IS NULL OR body_result_extensions_right_transferred_energy IN ('more_energy_in', 'equal_energy_in', 'more_energy_out')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'right_gas' AS "column", body_result_extensions_right_gas AS value, (body_result_extensions_right_gas IS NULL OR body_result_extensions_right_gas IN ('carbon_dioxide_low', 'carbon_dioxide_medium', 'carbon_dioxide_high', 'methane_low', 'methane_medium', 'methane_high', 'nitrogen_dioxide_low', 'nitrogen_dioxide_medium', 'nitrogen_dioxide_high', 'sulfur_dioxide_low', 'sulfur_dioxide_medium', 'sulfur_dioxide_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'right_human_factor' AS "column", body_result_extensions_right_human_factor AS value, (body_result_extensions_right_human_factor IS NULL OR body_result_extensions_right_human_factor IN ('combustion_low', 'combustion_medium', 'combustion_high', 'livestock_low', 'livestock_medium', 'livestock_high', 'forest_cover_low', 'forest_cover_medium', 'forest_cover_high', 'gas_capture_low', 'gas_capture_medium', 'gas_capture_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'right_temperature' AS "column", body_result_extensions_right_temperature AS value, (body_result_extensions_right_temperature IS NULL OR body_result_extensions_right_temperature IN ('temperature_low', 'temperature_medium', 'temperature_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'right_absorbed_energy' AS "column", body_result_extensions_right_absorbed_energy AS value, (body_result_extensions_right_absorbed_energy IS NULL OR body_result_extensions_right_absorbed_energy IN ('absorbed_energy_low', 'absorbed_energy_medium', 'absorbed_energy_high')) AS in_vocabulary FROM impact_events
  UNION ALL SELECT 'right_ice' AS "column", body_result_extensions_right_ice AS value, (body_result_extensions_right_ice IS NULL OR body_result_extensions_right_ice IN ('ice_low', 'ice_medium', 'ice_high')) AS in_vocabulary FROM impact_events
) GROUP BY ALL
