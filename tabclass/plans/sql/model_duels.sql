WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
r AS (SELECT * FROM model_runs WHERE run_id IN (SELECT run_id FROM s)
      QUALIFY row_number() OVER (PARTITION BY experiment_id, stage, model ORDER BY started_at DESC, run_id DESC) = 1),
m AS (SELECT r.experiment_id, r.stage, r.model, s.module_id, s.label, s.label = s.prediction AS hit FROM s JOIN r USING (run_id)
      QUALIFY row_number() OVER (PARTITION BY run_id, module_id ORDER BY score_id DESC) = 1),
d AS (SELECT a.experiment_id, a.stage, a.model AS model_a, b.model AS model_b, a.label, count(*) AS n,
             count(*) FILTER (WHERE a.hit AND NOT b.hit) AS a_only, count(*) FILTER (WHERE b.hit AND NOT a.hit) AS b_only
      FROM m a JOIN m b ON a.experiment_id = b.experiment_id AND a.stage = b.stage AND a.module_id = b.module_id
                       AND a.label = b.label AND a.model < b.model
      GROUP BY ALL)
SELECT *, CASE WHEN a_only = b_only THEN 1.0 ELSE least(1.0, 2 * list_sum([exp(
    lgamma(a_only + b_only + 1) - lgamma(i + 1) - lgamma(a_only + b_only - i + 1) - (a_only + b_only) * ln(2))
    FOR i IN range(0, least(a_only, b_only) + 1)])) END AS p_value
FROM d
