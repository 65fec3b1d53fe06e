WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1), c AS (SELECT run_id, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM s GROUP BY run_id),
m AS (SELECT run_id, tn+fp+fn+tp AS total, tn+fp AS s0, tp+fn AS s1,
        CASE WHEN tn+fn = 0 THEN 0.0 ELSE tn::DOUBLE/(tn+fn) END AS p0, CASE WHEN tn+fp = 0 THEN 0.0 ELSE tn::DOUBLE/(tn+fp) END AS r0,
        CASE WHEN 2*tn+fn+fp = 0 THEN 0.0 ELSE 2.0*tn/(2*tn+fn+fp) END AS f0,
        CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS p1, CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS r1,
        CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1_,
        (tp+tn)::DOUBLE/(tn+fp+fn+tp) AS acc FROM c)
SELECT run_id, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT run_id, '1', p1, r1, f1_, s1::BIGINT FROM m
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, acc, total::BIGINT FROM m
UNION ALL SELECT run_id, 'macro avg', (p0+p1)/2, (r0+r1)/2, (f0+f1_)/2, total::BIGINT FROM m
UNION ALL SELECT run_id, 'weighted avg', (p0*s0+p1*s1)/total, (r0*s0+r1*s1)/total, (f0*s0+f1_*s1)/total, total::BIGINT FROM m
