-- Per arrival day: events, unparsable times, late rows and the largest delay.
WITH ev AS (
  SELECT DISTINCT ON (event_id) stored_at::TIMESTAMP AS stored_at, CASE
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN try_strptime(request_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
           WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
             THEN try_strptime(request_time, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])
         END AS ts FROM canvas_events
),
d AS (SELECT stored_at, ts, epoch_us(stored_at) - epoch_us(ts) AS delay_us FROM ev)
SELECT stored_at::DATE AS stored_date, count(*) AS n_events, count(*) FILTER (WHERE ts IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE delay_us > 3600000000) AS n_late, max(delay_us) / 1e6 AS max_delay_seconds
FROM d GROUP BY ALL
