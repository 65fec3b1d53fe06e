WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY run_id) = 1),
c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s WHERE score IS NOT NULL GROUP BY run_id, score),
t AS (SELECT run_id, score, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps, sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N,
             row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS i
      FROM c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT *, lag(fps) OVER o AS fp0, lead(fps) OVER o AS fp2, lag(tps) OVER o AS tp0, lead(tps) OVER o AS tp2
      FROM t WHERE P > 0 AND N > 0 WINDOW o AS (PARTITION BY run_id ORDER BY i)),
kept AS (SELECT * FROM k WHERE fp0 IS NULL OR fp2 IS NULL OR fp0 - 2*fps + fp2 <> 0 OR tp0 - 2*tps + tp2 <> 0)
SELECT run_id, 0 AS seq, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM (SELECT DISTINCT run_id FROM kept)
UNION ALL
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY i))::INT AS seq, score AS threshold, fps / N AS fpr, tps / P AS tpr FROM kept
