WITH m AS (SELECT system_id, module_id, measured_at, count(*) AS rows, max(CASE WHEN ingested_at > measured_at + INTERVAL 24 HOURS THEN 1 ELSE 0 END) AS late FROM modules GROUP BY ALL),
p AS (SELECT system_id, module_id, sum(rows) AS rows, count(*) AS measurements, sum(late) AS late FROM m GROUP BY ALL)
SELECT system_id, sum(rows)::BIGINT AS n_rows, (sum(rows) - sum(measurements))::BIGINT AS n_repeats, sum(measurements)::BIGINT AS n_measurements,
       count(*) AS n_modules, count(*) FILTER (WHERE measurements >= 2) AS n_remeasured, sum(late)::BIGINT AS n_late FROM p GROUP BY system_id
