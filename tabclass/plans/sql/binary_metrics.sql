WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1), c AS (SELECT run_id, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM s GROUP BY run_id) SELECT run_id, CASE WHEN tn+fp+fn+tp > 0 THEN (tp+tn)::DOUBLE/(tn+fp+fn+tp) END AS accuracy, CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS precision, CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS recall, CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1, sqrt(greatest(0.0, 1.0 - (tp+tn)::DOUBLE/(tn+fp+fn+tp))) AS rmse FROM c
