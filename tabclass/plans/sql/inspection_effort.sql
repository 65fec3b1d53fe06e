WITH scores AS (
  SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id
), sizes AS (
  SELECT module_id, arg_max(struct_pack(loc := loc), measured_at).loc AS loc FROM modules GROUP BY module_id
), rows AS (
  SELECT run_id, score_id, module_id, label, score, loc,
         coalesce(score IS NOT NULL AND NOT isnan(score) AND NOT isnan(loc) AND loc > 0, false) AS usable
  FROM scores LEFT JOIN sizes USING (module_id)
), skipped AS (
  SELECT run_id, count(*) FILTER (NOT usable) AS n_skipped FROM rows GROUP BY run_id
), read AS (
  SELECT *, sum(loc) OVER so_far AS lines, sum(label) OVER so_far AS found,
         sum(loc) OVER (PARTITION BY run_id) AS total_loc, sum(label) OVER (PARTITION BY run_id) AS n_defects
  FROM rows WHERE usable
  WINDOW so_far AS (PARTITION BY run_id ORDER BY score DESC, loc, module_id, score_id ROWS UNBOUNDED PRECEDING)
)
SELECT run_id, count(*) AS n_modules, any_value(n_skipped) AS n_skipped, any_value(n_defects)::BIGINT AS n_defects,
       any_value(total_loc) AS total_loc, count(*) FILTER (5 * lines <= total_loc) AS n_read,
       coalesce(sum(label) FILTER (5 * lines <= total_loc), 0)::BIGINT AS n_found,
       CASE WHEN any_value(n_defects) > 0 THEN coalesce(sum(label) FILTER (5 * lines <= total_loc), 0) / any_value(n_defects) END AS recall_20,
       CASE WHEN any_value(n_defects) > 0 THEN min(lines) FILTER (5 * found >= 4 * n_defects) / any_value(total_loc) END AS effort_80
FROM read JOIN skipped USING (run_id) GROUP BY run_id
