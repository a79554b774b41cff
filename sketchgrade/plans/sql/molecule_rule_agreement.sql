-- Three-class agreement of each molecule rule with the human label.
WITH ev AS (
  SELECT event_id, user_business_key,
         coalesce(body_result_extensions_left_gas, 'absent') AS left_gas, coalesce(body_result_extensions_right_gas, 'absent') AS right_gas,
         coalesce(body_result_extensions_left_absorbed_energy, 'absent') AS left_absorbed_energy,
         coalesce(body_result_extensions_right_absorbed_energy, 'absent') AS right_absorbed_energy,
         coalesce(body_result_extensions_left_transferred_energy, 'absent') AS left_transferred_energy,
         coalesce(body_result_extensions_right_transferred_energy, 'absent') AS right_transferred_energy
  FROM molecule_events
),
ranked AS (
  SELECT *,
    nullif(regexp_extract(left_gas, 'absent|carbon_dioxide|methane|nitrogen_dioxide|sulfur_dioxide'), '') AS gas_left,
    nullif(regexp_extract(right_gas, 'absent|carbon_dioxide|methane|nitrogen_dioxide|sulfur_dioxide'), '') AS gas_right,
    list_position(['absent', 'low', 'medium', 'high'], nullif(regexp_extract(left_gas, 'absent|low|medium|high'), '')) - 1 AS concentration_left,
    list_position(['absent', 'low', 'medium', 'high'], nullif(regexp_extract(right_gas, 'absent|low|medium|high'), '')) - 1 AS concentration_right,
    list_position(['absent', 'low', 'medium', 'high'], nullif(regexp_extract(left_absorbed_energy, 'absent|low|medium|high'), '')) - 1 AS absorbed_left,
    list_position(['absent', 'low', 'medium', 'high'], nullif(regexp_extract(right_absorbed_energy, 'absent|low|medium|high'), '')) - 1 AS absorbed_right
  FROM ev
),
rules AS (
  SELECT *,
    (left_gas = 'absent' AND right_gas = 'absent') AS gas_absent,
    NOT (
      (left_gas = 'absent' AND right_gas = 'absent')
      OR coalesce(gas_left IN ('nitrogen_dioxide', 'sulfur_dioxide'), false)
      OR coalesce(gas_right IN ('nitrogen_dioxide', 'sulfur_dioxide'), false)
      OR coalesce(gas_left = 'carbon_dioxide' AND gas_right = 'methane', false)
      OR coalesce(gas_left = 'methane' AND gas_right = 'carbon_dioxide', false)
    ) AS gas_correct,
    CASE WHEN concentration_left IS NULL OR concentration_right IS NULL THEN NULL
         WHEN left_gas = 'absent' AND right_gas = 'absent' THEN 2
         ELSE (concentration_left < concentration_right)::INT END AS concentration_code,
    CASE WHEN absorbed_left IS NULL OR absorbed_right IS NULL THEN NULL
         WHEN left_absorbed_energy = 'absent' AND right_absorbed_energy = 'absent' THEN 2
         ELSE (absorbed_left < absorbed_right)::INT END AS absorbed_code,
    CASE WHEN left_gas = 'absent' AND right_gas = 'absent' THEN 'ignore'
         WHEN concentration_left < concentration_right THEN 'accept'
         WHEN concentration_left >= concentration_right THEN 'reject' END AS concentration_rule,
    CASE WHEN left_absorbed_energy = 'absent' AND right_absorbed_energy = 'absent' THEN 'ignore'
         WHEN absorbed_left < absorbed_right THEN 'accept'
         WHEN absorbed_left >= absorbed_right THEN 'reject' END AS absorption_rule,
    CASE WHEN right_transferred_energy = 'absent' THEN 'ignore'
         WHEN right_transferred_energy = 'more_energy_in' THEN 'accept'
         WHEN right_transferred_energy IN ('equal_energy_in', 'more_energy_out') THEN 'reject' END AS transfer_rule
  FROM ranked
),
scored AS (
  SELECT *, CASE WHEN gas_correct THEN 'accept' WHEN gas_absent THEN 'ignore' ELSE 'reject' END AS molecule_rule FROM rules
),
labels AS (
  SELECT DISTINCT external_id, string_split(external_id, '_')[1] AS activity_business_key, string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS user_business_key, agreement,
         json_extract_string(label_json, '$."molecule"') AS molecule, json_extract_string(label_json, '$."concentration"') AS concentration, json_extract_string(label_json, '$."absorption"') AS absorption, json_extract_string(label_json, '$."transfer"') AS transfer
  FROM (SELECT DISTINCT * FROM annotations WHERE task = 'molecule' AND json_valid(label_json))
),
joined AS (SELECT s.*, l.molecule, l.concentration, l.absorption, l.transfer FROM scored s JOIN labels l ON s.user_business_key = l.user_business_key),
pairs AS (
  SELECT * FROM (
  SELECT 'molecule' AS item, molecule_rule AS predicted, molecule AS actual FROM joined
  UNION ALL SELECT 'concentration' AS item, concentration_rule AS predicted, concentration AS actual FROM joined
  UNION ALL SELECT 'absorption' AS item, absorption_rule AS predicted, absorption AS actual FROM joined
  UNION ALL SELECT 'transfer' AS item, transfer_rule AS predicted, transfer AS actual FROM joined
  ) WHERE predicted IN ('accept', 'reject', 'ignore') AND actual IN ('accept', 'reject', 'ignore')
),
pm AS (SELECT item, predicted AS cls, count(*) AS c FROM pairs GROUP BY ALL),
am AS (SELECT item, actual AS cls, count(*) AS c FROM pairs GROUP BY ALL),
tot AS (SELECT item, count(*) AS n, count(*) FILTER (WHERE predicted = actual) AS agree FROM pairs GROUP BY ALL),
pe AS (SELECT am.item, sum(am.c * coalesce(pm.c, 0)) AS s, max(am.c) AS largest
       FROM am LEFT JOIN pm ON am.item = pm.item AND am.cls = pm.cls GROUP BY am.item),
m AS (SELECT tot.item, n, CASE WHEN (n) = 0 THEN NULL ELSE (agree)::DOUBLE / (n) END AS po, CASE WHEN (n * n) = 0 THEN NULL ELSE (s)::DOUBLE / (n * n) END AS pe, CASE WHEN (n) = 0 THEN NULL ELSE (largest)::DOUBLE / (n) END AS nir
      FROM tot JOIN pe ON tot.item = pe.item)
SELECT item, n, po AS accuracy, nir AS no_information_rate,
       CASE WHEN pe = 1 THEN NULL ELSE (po - pe) / (1 - pe) END AS kappa FROM m
