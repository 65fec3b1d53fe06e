WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1), c AS (SELECT run_id, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM s GROUP BY run_id), a AS (SELECT run_id, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT run_id, score, count(*) FILTER (WHERE label = 1 AND score IS NOT NULL) AS pos, count(*) FILTER (WHERE label = 0 AND score IS NOT NULL) AS neg FROM s GROUP BY run_id, score)) GROUP BY run_id), e AS (SELECT c.run_id, r.experiment_id, r.model, r.stage, tn, fp, fn, tp, CASE WHEN tn+fp+fn+tp > 0 THEN (tp+tn)::DOUBLE/(tn+fp+fn+tp) END AS accuracy, CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS precision, CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS recall, CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1, sqrt(greatest(0.0, 1.0 - (tp+tn)::DOUBLE/(tn+fp+fn+tp))) AS rmse, a.auc FROM c LEFT JOIN a USING (run_id) LEFT JOIN model_runs r USING (run_id)), lb AS (SELECT experiment_id, stage, (row_number() OVER (PARTITION BY experiment_id, stage ORDER BY f1 DESC, CASE model WHEN 'Random Forest' THEN 0 WHEN 'Gaussian Naive Bayes' THEN 1 WHEN 'Logistic Regression' THEN 2 WHEN 'Decision Tree' THEN 3 WHEN 'K-Nearest Neighbors' THEN 4 ELSE 5 END, run_id))::INT AS rank, model, run_id, accuracy, precision, recall, f1, auc, rmse FROM e WHERE stage IN ('baseline', 'smote')),
x AS (SELECT experiment_id, max(system_id) AS system_id, count(*) AS n_runs FROM model_runs GROUP BY experiment_id),
cm AS (SELECT r.experiment_id, s.module_id, max(s.label) AS label FROM s JOIN model_runs r USING (run_id) WHERE r.stage = 'cv' GROUP BY ALL),
cv AS (SELECT experiment_id, count(*) AS n_modules, 100.0 * avg(label) AS pct_pos FROM cm GROUP BY experiment_id)
SELECT x.experiment_id, x.system_id, sy.system_name, x.n_runs, coalesce(cv.n_modules, 0)::BIGINT AS n_modules, cv.pct_pos,
       b.model AS best_baseline, b.f1 AS best_baseline_f1, m.model AS best_smote, m.f1 AS best_smote_f1
FROM x LEFT JOIN systems sy ON sy.system_id = x.system_id LEFT JOIN cv USING (experiment_id)
LEFT JOIN (SELECT * FROM lb WHERE stage = 'baseline' AND rank = 1) b USING (experiment_id)
LEFT JOIN (SELECT * FROM lb WHERE stage = 'smote' AND rank = 1) m USING (experiment_id)
