WITH ev AS (SELECT score_id, count(*) AS copies, any_value(run_id) AS run_id, any_value(module_id) AS module_id, any_value(fold) AS fold,
                   bool_or(score IS NULL) AS null_score FROM model_scores GROUP BY score_id),
km AS (SELECT DISTINCT module_id FROM modules),
pr AS (SELECT ev.run_id, sum(copies)::BIGINT AS n_rows, count(*) AS events,
              count(*) FILTER (WHERE km.module_id IS NULL) AS n_unknown_module,
              count(*) FILTER (WHERE ev.fold IS NULL AND r.stage IN ('cv', 'tune')) AS n_missing_fold,
              count(*) FILTER (WHERE null_score) AS n_null_score
       FROM ev LEFT JOIN km ON km.module_id = ev.module_id LEFT JOIN model_runs r ON r.run_id = ev.run_id GROUP BY ev.run_id)
SELECT coalesce(pr.run_id, r.run_id) AS run_id, r.run_id IS NOT NULL AS known_run, coalesce(n_rows, 0)::BIGINT AS n_rows,
       coalesce(n_rows - events, 0)::BIGINT AS n_relogged, coalesce(n_unknown_module, 0)::BIGINT AS n_unknown_module,
       coalesce(n_missing_fold, 0)::BIGINT AS n_missing_fold, coalesce(n_null_score, 0)::BIGINT AS n_null_score
FROM pr FULL OUTER JOIN (SELECT run_id FROM model_runs) r ON r.run_id = pr.run_id
