WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1) SELECT * FROM (SELECT 'module_id' AS column, count(*) FILTER (WHERE module_id IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE module_id IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'system_id' AS column, count(*) FILTER (WHERE system_id IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE system_id IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'module_path' AS column, count(*) FILTER (WHERE module_path IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE module_path IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'measured_at' AS column, count(*) FILTER (WHERE measured_at IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE measured_at IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'ingested_at' AS column, count(*) FILTER (WHERE ingested_at IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE ingested_at IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'loc' AS column, count(*) FILTER (WHERE loc IS NULL OR isnan(loc)) AS n_missing, 100.0 * count(*) FILTER (WHERE loc IS NULL OR isnan(loc)) / count(*) AS pct FROM snap
UNION ALL SELECT 'v_g' AS column, count(*) FILTER (WHERE v_g IS NULL OR isnan(v_g)) AS n_missing, 100.0 * count(*) FILTER (WHERE v_g IS NULL OR isnan(v_g)) / count(*) AS pct FROM snap
UNION ALL SELECT 'ev_g' AS column, count(*) FILTER (WHERE ev_g IS NULL OR isnan(ev_g)) AS n_missing, 100.0 * count(*) FILTER (WHERE ev_g IS NULL OR isnan(ev_g)) / count(*) AS pct FROM snap
UNION ALL SELECT 'iv_g' AS column, count(*) FILTER (WHERE iv_g IS NULL OR isnan(iv_g)) AS n_missing, 100.0 * count(*) FILTER (WHERE iv_g IS NULL OR isnan(iv_g)) / count(*) AS pct FROM snap
UNION ALL SELECT 'n' AS column, count(*) FILTER (WHERE n IS NULL OR isnan(n)) AS n_missing, 100.0 * count(*) FILTER (WHERE n IS NULL OR isnan(n)) / count(*) AS pct FROM snap
UNION ALL SELECT 'v' AS column, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing, 100.0 * count(*) FILTER (WHERE v IS NULL OR isnan(v)) / count(*) AS pct FROM snap
UNION ALL SELECT 'l' AS column, count(*) FILTER (WHERE l IS NULL OR isnan(l)) AS n_missing, 100.0 * count(*) FILTER (WHERE l IS NULL OR isnan(l)) / count(*) AS pct FROM snap
UNION ALL SELECT 'd' AS column, count(*) FILTER (WHERE d IS NULL OR isnan(d)) AS n_missing, 100.0 * count(*) FILTER (WHERE d IS NULL OR isnan(d)) / count(*) AS pct FROM snap
UNION ALL SELECT 'i' AS column, count(*) FILTER (WHERE i IS NULL OR isnan(i)) AS n_missing, 100.0 * count(*) FILTER (WHERE i IS NULL OR isnan(i)) / count(*) AS pct FROM snap
UNION ALL SELECT 'e' AS column, count(*) FILTER (WHERE e IS NULL OR isnan(e)) AS n_missing, 100.0 * count(*) FILTER (WHERE e IS NULL OR isnan(e)) / count(*) AS pct FROM snap
UNION ALL SELECT 'b' AS column, count(*) FILTER (WHERE b IS NULL OR isnan(b)) AS n_missing, 100.0 * count(*) FILTER (WHERE b IS NULL OR isnan(b)) / count(*) AS pct FROM snap
UNION ALL SELECT 't' AS column, count(*) FILTER (WHERE t IS NULL OR isnan(t)) AS n_missing, 100.0 * count(*) FILTER (WHERE t IS NULL OR isnan(t)) / count(*) AS pct FROM snap
UNION ALL SELECT 'lo_code' AS column, count(*) FILTER (WHERE lo_code IS NULL OR isnan(lo_code)) AS n_missing, 100.0 * count(*) FILTER (WHERE lo_code IS NULL OR isnan(lo_code)) / count(*) AS pct FROM snap
UNION ALL SELECT 'lo_comment' AS column, count(*) FILTER (WHERE lo_comment IS NULL OR isnan(lo_comment)) AS n_missing, 100.0 * count(*) FILTER (WHERE lo_comment IS NULL OR isnan(lo_comment)) / count(*) AS pct FROM snap
UNION ALL SELECT 'lo_blank' AS column, count(*) FILTER (WHERE lo_blank IS NULL OR isnan(lo_blank)) AS n_missing, 100.0 * count(*) FILTER (WHERE lo_blank IS NULL OR isnan(lo_blank)) / count(*) AS pct FROM snap
UNION ALL SELECT 'loc_code_and_comment' AS column, count(*) FILTER (WHERE loc_code_and_comment IS NULL OR isnan(loc_code_and_comment)) AS n_missing, 100.0 * count(*) FILTER (WHERE loc_code_and_comment IS NULL OR isnan(loc_code_and_comment)) / count(*) AS pct FROM snap
UNION ALL SELECT 'uniq_op' AS column, count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'uniq_opnd' AS column, count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'total_op' AS column, count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'total_opnd' AS column, count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'branch_count' AS column, count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(branch_count, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(branch_count, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) / count(*) AS pct FROM snap
UNION ALL SELECT 'defects' AS column, count(*) FILTER (WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NULL) AS n_missing, 100.0 * count(*) FILTER (WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NULL) / count(*) AS pct FROM snap) WHERE n_missing > 0
