WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1), a AS (SELECT run_id, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM (SELECT run_id, score, count(*) FILTER (WHERE label = 1 AND score IS NOT NULL) AS pos, count(*) FILTER (WHERE label = 0 AND score IS NOT NULL) AS neg FROM s GROUP BY run_id, score)) GROUP BY run_id) SELECT run_id, n_pos, n_neg, auc FROM a
