WITH scores AS (
  SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id
), usable AS (
  SELECT * FROM scores WHERE score IS NOT NULL AND NOT isnan(score)
), latest AS (
  SELECT experiment_id, model, stage, run_id FROM model_runs
  WHERE stage IN ('cv', 'baseline', 'smote') AND run_id IN (SELECT run_id FROM usable)
  QUALIFY row_number() OVER (PARTITION BY experiment_id, model, stage ORDER BY started_at DESC, run_id DESC) = 1
), rows AS (
  SELECT l.experiment_id, l.model, l.stage, u.label, u.prediction, u.score FROM usable u JOIN latest l USING (run_id)
), counts AS (
  SELECT experiment_id, model, score, count(*) FILTER (label = 1) AS pos, count(*) AS n
  FROM rows WHERE stage = 'cv' GROUP BY ALL
), above AS (
  SELECT experiment_id, model, score,
         sum(pos) OVER (PARTITION BY experiment_id, model ORDER BY score DESC) AS tp,
         sum(n) OVER (PARTITION BY experiment_id, model ORDER BY score DESC) AS predicted,
         sum(pos) OVER (PARTITION BY experiment_id, model) AS actual
  FROM counts
), chosen AS (
  SELECT experiment_id, model, score AS threshold, 2.0::DOUBLE * tp / (predicted + actual) AS cv_f1 FROM above
  QUALIFY row_number() OVER (PARTITION BY experiment_id, model
                             ORDER BY 2.0::DOUBLE * tp / (predicted + actual) DESC, score DESC) = 1
), judged AS (
  SELECT r.*, c.threshold, c.cv_f1, p.way, CASE WHEN p.way = 'tuned' THEN (r.score >= c.threshold)::INT ELSE r.prediction END AS guess
  FROM rows r JOIN chosen c USING (experiment_id, model)
  JOIN (VALUES ('baseline', 'default'), ('baseline', 'tuned'), ('smote', 'smote')) p(stage, way) ON p.stage = r.stage
), quality AS (
  SELECT experiment_id, model, threshold, cv_f1, way,
         coalesce(2.0::DOUBLE * count(*) FILTER (label = 1 AND guess = 1)
                  / nullif(count(*) FILTER (label = 1) + count(*) FILTER (guess = 1), 0), 0) AS f1,
         coalesce(count(*) FILTER (label = 1 AND guess = 1)::DOUBLE / nullif(count(*) FILTER (label = 1), 0), 0) AS recall
  FROM judged GROUP BY ALL
)
SELECT experiment_id, model, threshold, cv_f1,
       max(f1) FILTER (way = 'default') AS f1_default, max(f1) FILTER (way = 'tuned') AS f1_tuned,
       max(f1) FILTER (way = 'smote') AS f1_smote, max(recall) FILTER (way = 'default') AS recall_default,
       max(recall) FILTER (way = 'tuned') AS recall_tuned, max(recall) FILTER (way = 'smote') AS recall_smote,
       max(f1) FILTER (way = 'tuned') - max(f1) FILTER (way = 'default') AS f1_gain
FROM quality GROUP BY ALL HAVING f1_default IS NOT NULL
