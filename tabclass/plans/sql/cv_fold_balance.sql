WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1),
f AS (SELECT s.run_id, fold, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
      FROM s JOIN model_runs r USING (run_id) WHERE r.stage IN ('cv', 'tune') AND fold IS NOT NULL GROUP BY s.run_id, fold)
SELECT run_id, fold, n_pos, n_neg,
       (max(n_pos) OVER (PARTITION BY run_id) - min(n_pos) OVER (PARTITION BY run_id) <= 1) AND
       (max(n_neg) OVER (PARTITION BY run_id) - min(n_neg) OVER (PARTITION BY run_id) <= 1) AS balanced
FROM f
