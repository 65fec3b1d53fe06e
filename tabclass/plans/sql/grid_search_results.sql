WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1), fm AS (SELECT run_id, fold, count(*) AS n, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM s WHERE fold IS NOT NULL GROUP BY run_id, fold), fm1 AS (SELECT *, CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1 FROM fm), g AS (SELECT r.experiment_id, st.run_id, r.params.n_estimators AS n_estimators, r.params.max_depth AS max_depth, r.params.min_samples_split AS min_samples_split, st.n_folds, mean_f1, std_f1,
       (row_number() OVER (PARTITION BY r.experiment_id ORDER BY mean_f1 DESC, r.params.n_estimators, r.params.max_depth NULLS FIRST, r.params.min_samples_split, st.run_id))::INT AS rank
FROM (SELECT run_id, count(*)::INT AS n_folds, avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1 FROM fm1 GROUP BY run_id) st JOIN model_runs r USING (run_id) WHERE r.stage = 'tune') SELECT *, rank = 1 AS is_best FROM g
