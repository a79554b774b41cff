-- Redelivered event ids and echo rows of the canvas log.
WITH ids AS (SELECT event_id, count(*) AS c FROM canvas_events GROUP BY ALL),
a AS (SELECT sum(c) AS n_rows, count(*) AS n_event_ids, count(*) FILTER (WHERE c > 1) AS n_redelivered FROM ids),
b AS (SELECT count(*) AS n_states FROM (SELECT DISTINCT body_actor_account_name, body_result_extensions_submission_id, request_time, body_result_extensions_panel, body_result_extensions_object_id, body_result_extensions_head_x, body_result_extensions_head_y, body_result_extensions_tail_x, body_result_extensions_tail_y, body_result_extensions_molecule_x, body_result_extensions_molecule_y FROM canvas_events))
SELECT n_rows, n_event_ids, n_redelivered, n_states, n_event_ids - n_states AS n_echo_ids FROM a, b
