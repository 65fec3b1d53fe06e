WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1), c AS (SELECT run_id, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM s GROUP BY run_id), a AS (SELECT run_id, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT run_id, score, count(*) FILTER (WHERE label = 1 AND score IS NOT NULL) AS pos, count(*) FILTER (WHERE label = 0 AND score IS NOT NULL) AS neg FROM s GROUP BY run_id, score)) GROUP BY run_id), e AS (SELECT c.run_id, r.experiment_id, r.model, r.stage, tn, fp, fn, tp, CASE WHEN tn+fp+fn+tp > 0 THEN (tp+tn)::DOUBLE/(tn+fp+fn+tp) END AS accuracy, CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS precision, CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS recall, CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1, sqrt(greatest(0.0, 1.0 - (tp+tn)::DOUBLE/(tn+fp+fn+tp))) AS rmse, a.auc FROM c LEFT JOIN a USING (run_id) LEFT JOIN model_runs r USING (run_id)),
pick AS (SELECT e.experiment_id, e.model, e.stage, e.f1, e.recall FROM e JOIN model_runs r USING (run_id)
         WHERE e.stage IN ('baseline', 'smote')
         QUALIFY row_number() OVER (PARTITION BY e.experiment_id, e.model, e.stage ORDER BY r.started_at DESC, e.run_id DESC) = 1)
SELECT b.experiment_id, b.model, b.f1 AS f1_before, a.f1 AS f1_after, a.f1 - b.f1 AS f1_delta,
       b.recall AS recall_before, a.recall AS recall_after, a.recall - b.recall AS recall_delta
FROM pick b JOIN pick a ON a.experiment_id = b.experiment_id AND a.model = b.model
WHERE b.stage = 'baseline' AND a.stage = 'smote'
