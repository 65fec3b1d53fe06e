WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1), L AS (SELECT module_id, system_id, CASE WHEN isnan(loc) THEN NULL ELSE loc END AS loc, CASE WHEN isnan(v_g) THEN NULL ELSE v_g END AS v_g, CASE WHEN isnan(ev_g) THEN NULL ELSE ev_g END AS ev_g, CASE WHEN isnan(iv_g) THEN NULL ELSE iv_g END AS iv_g, CASE WHEN isnan(n) THEN NULL ELSE n END AS n, CASE WHEN isnan(v) THEN NULL ELSE v END AS v, CASE WHEN isnan(l) THEN NULL ELSE l END AS l, CASE WHEN isnan(d) THEN NULL ELSE d END AS d, CASE WHEN isnan(i) THEN NULL ELSE i END AS i, CASE WHEN isnan(e) THEN NULL ELSE e END AS e, CASE WHEN isnan(b) THEN NULL ELSE b END AS b, CASE WHEN isnan(t) THEN NULL ELSE t END AS t, CASE WHEN isnan(lo_code) THEN NULL ELSE lo_code END AS lo_code, CASE WHEN isnan(lo_comment) THEN NULL ELSE lo_comment END AS lo_comment, CASE WHEN isnan(lo_blank) THEN NULL ELSE lo_blank END AS lo_blank, CASE WHEN isnan(loc_code_and_comment) THEN NULL ELSE loc_code_and_comment END AS loc_code_and_comment, CASE WHEN regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_op, CASE WHEN regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_opnd, CASE WHEN regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_op, CASE WHEN regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_opnd, CASE WHEN regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(branch_count, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS branch_count, (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END)::INT AS label FROM snap WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NOT NULL) SELECT 'loc' AS feature_a, 'v_g' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND v_g IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND v_g IS NOT NULL) >= 2 THEN covar_pop(v_g, loc) FILTER (WHERE loc IS NOT NULL AND v_g IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND v_g IS NOT NULL) * stddev_pop(v_g) FILTER (WHERE loc IS NOT NULL AND v_g IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'ev_g' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND ev_g IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND ev_g IS NOT NULL) >= 2 THEN covar_pop(ev_g, loc) FILTER (WHERE loc IS NOT NULL AND ev_g IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND ev_g IS NOT NULL) * stddev_pop(ev_g) FILTER (WHERE loc IS NOT NULL AND ev_g IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'iv_g' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND iv_g IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND iv_g IS NOT NULL) >= 2 THEN covar_pop(iv_g, loc) FILTER (WHERE loc IS NOT NULL AND iv_g IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND iv_g IS NOT NULL) * stddev_pop(iv_g) FILTER (WHERE loc IS NOT NULL AND iv_g IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'n' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND n IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND n IS NOT NULL) >= 2 THEN covar_pop(n, loc) FILTER (WHERE loc IS NOT NULL AND n IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND n IS NOT NULL) * stddev_pop(n) FILTER (WHERE loc IS NOT NULL AND n IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'v' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND v IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND v IS NOT NULL) >= 2 THEN covar_pop(v, loc) FILTER (WHERE loc IS NOT NULL AND v IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND v IS NOT NULL) * stddev_pop(v) FILTER (WHERE loc IS NOT NULL AND v IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'l' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND l IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND l IS NOT NULL) >= 2 THEN covar_pop(l, loc) FILTER (WHERE loc IS NOT NULL AND l IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND l IS NOT NULL) * stddev_pop(l) FILTER (WHERE loc IS NOT NULL AND l IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'd' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND d IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND d IS NOT NULL) >= 2 THEN covar_pop(d, loc) FILTER (WHERE loc IS NOT NULL AND d IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND d IS NOT NULL) * stddev_pop(d) FILTER (WHERE loc IS NOT NULL AND d IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, loc) FILTER (WHERE loc IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE loc IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, loc) FILTER (WHERE loc IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE loc IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, loc) FILTER (WHERE loc IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE loc IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, loc) FILTER (WHERE loc IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE loc IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, loc) FILTER (WHERE loc IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE loc IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, loc) FILTER (WHERE loc IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE loc IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, loc) FILTER (WHERE loc IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE loc IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, loc) FILTER (WHERE loc IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE loc IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, loc) FILTER (WHERE loc IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE loc IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, loc) FILTER (WHERE loc IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE loc IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, loc) FILTER (WHERE loc IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE loc IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, loc) FILTER (WHERE loc IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE loc IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE loc IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, loc) FILTER (WHERE loc IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(loc) FILTER (WHERE loc IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE loc IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'ev_g' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND ev_g IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND ev_g IS NOT NULL) >= 2 THEN covar_pop(ev_g, v_g) FILTER (WHERE v_g IS NOT NULL AND ev_g IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND ev_g IS NOT NULL) * stddev_pop(ev_g) FILTER (WHERE v_g IS NOT NULL AND ev_g IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'iv_g' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND iv_g IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND iv_g IS NOT NULL) >= 2 THEN covar_pop(iv_g, v_g) FILTER (WHERE v_g IS NOT NULL AND iv_g IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND iv_g IS NOT NULL) * stddev_pop(iv_g) FILTER (WHERE v_g IS NOT NULL AND iv_g IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'n' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND n IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND n IS NOT NULL) >= 2 THEN covar_pop(n, v_g) FILTER (WHERE v_g IS NOT NULL AND n IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND n IS NOT NULL) * stddev_pop(n) FILTER (WHERE v_g IS NOT NULL AND n IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'v' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND v IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND v IS NOT NULL) >= 2 THEN covar_pop(v, v_g) FILTER (WHERE v_g IS NOT NULL AND v IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND v IS NOT NULL) * stddev_pop(v) FILTER (WHERE v_g IS NOT NULL AND v IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'l' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND l IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND l IS NOT NULL) >= 2 THEN covar_pop(l, v_g) FILTER (WHERE v_g IS NOT NULL AND l IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND l IS NOT NULL) * stddev_pop(l) FILTER (WHERE v_g IS NOT NULL AND l IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'd' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND d IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND d IS NOT NULL) >= 2 THEN covar_pop(d, v_g) FILTER (WHERE v_g IS NOT NULL AND d IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND d IS NOT NULL) * stddev_pop(d) FILTER (WHERE v_g IS NOT NULL AND d IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, v_g) FILTER (WHERE v_g IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE v_g IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, v_g) FILTER (WHERE v_g IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE v_g IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, v_g) FILTER (WHERE v_g IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE v_g IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, v_g) FILTER (WHERE v_g IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE v_g IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, v_g) FILTER (WHERE v_g IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE v_g IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, v_g) FILTER (WHERE v_g IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE v_g IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, v_g) FILTER (WHERE v_g IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE v_g IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, v_g) FILTER (WHERE v_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE v_g IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, v_g) FILTER (WHERE v_g IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE v_g IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, v_g) FILTER (WHERE v_g IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE v_g IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, v_g) FILTER (WHERE v_g IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE v_g IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, v_g) FILTER (WHERE v_g IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE v_g IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v_g' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE v_g IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v_g IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, v_g) FILTER (WHERE v_g IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(v_g) FILTER (WHERE v_g IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE v_g IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'iv_g' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND iv_g IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND iv_g IS NOT NULL) >= 2 THEN covar_pop(iv_g, ev_g) FILTER (WHERE ev_g IS NOT NULL AND iv_g IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND iv_g IS NOT NULL) * stddev_pop(iv_g) FILTER (WHERE ev_g IS NOT NULL AND iv_g IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'n' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND n IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND n IS NOT NULL) >= 2 THEN covar_pop(n, ev_g) FILTER (WHERE ev_g IS NOT NULL AND n IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND n IS NOT NULL) * stddev_pop(n) FILTER (WHERE ev_g IS NOT NULL AND n IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'v' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND v IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND v IS NOT NULL) >= 2 THEN covar_pop(v, ev_g) FILTER (WHERE ev_g IS NOT NULL AND v IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND v IS NOT NULL) * stddev_pop(v) FILTER (WHERE ev_g IS NOT NULL AND v IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'l' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND l IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND l IS NOT NULL) >= 2 THEN covar_pop(l, ev_g) FILTER (WHERE ev_g IS NOT NULL AND l IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND l IS NOT NULL) * stddev_pop(l) FILTER (WHERE ev_g IS NOT NULL AND l IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'd' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND d IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND d IS NOT NULL) >= 2 THEN covar_pop(d, ev_g) FILTER (WHERE ev_g IS NOT NULL AND d IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND d IS NOT NULL) * stddev_pop(d) FILTER (WHERE ev_g IS NOT NULL AND d IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, ev_g) FILTER (WHERE ev_g IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE ev_g IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, ev_g) FILTER (WHERE ev_g IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE ev_g IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, ev_g) FILTER (WHERE ev_g IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE ev_g IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, ev_g) FILTER (WHERE ev_g IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE ev_g IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, ev_g) FILTER (WHERE ev_g IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE ev_g IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, ev_g) FILTER (WHERE ev_g IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE ev_g IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, ev_g) FILTER (WHERE ev_g IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE ev_g IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, ev_g) FILTER (WHERE ev_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE ev_g IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, ev_g) FILTER (WHERE ev_g IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE ev_g IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, ev_g) FILTER (WHERE ev_g IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE ev_g IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, ev_g) FILTER (WHERE ev_g IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE ev_g IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, ev_g) FILTER (WHERE ev_g IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE ev_g IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'ev_g' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE ev_g IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE ev_g IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, ev_g) FILTER (WHERE ev_g IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(ev_g) FILTER (WHERE ev_g IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE ev_g IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'n' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND n IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND n IS NOT NULL) >= 2 THEN covar_pop(n, iv_g) FILTER (WHERE iv_g IS NOT NULL AND n IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND n IS NOT NULL) * stddev_pop(n) FILTER (WHERE iv_g IS NOT NULL AND n IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'v' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND v IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND v IS NOT NULL) >= 2 THEN covar_pop(v, iv_g) FILTER (WHERE iv_g IS NOT NULL AND v IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND v IS NOT NULL) * stddev_pop(v) FILTER (WHERE iv_g IS NOT NULL AND v IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'l' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND l IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND l IS NOT NULL) >= 2 THEN covar_pop(l, iv_g) FILTER (WHERE iv_g IS NOT NULL AND l IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND l IS NOT NULL) * stddev_pop(l) FILTER (WHERE iv_g IS NOT NULL AND l IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'd' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND d IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND d IS NOT NULL) >= 2 THEN covar_pop(d, iv_g) FILTER (WHERE iv_g IS NOT NULL AND d IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND d IS NOT NULL) * stddev_pop(d) FILTER (WHERE iv_g IS NOT NULL AND d IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, iv_g) FILTER (WHERE iv_g IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE iv_g IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, iv_g) FILTER (WHERE iv_g IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE iv_g IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, iv_g) FILTER (WHERE iv_g IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE iv_g IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, iv_g) FILTER (WHERE iv_g IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE iv_g IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, iv_g) FILTER (WHERE iv_g IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE iv_g IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, iv_g) FILTER (WHERE iv_g IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE iv_g IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, iv_g) FILTER (WHERE iv_g IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE iv_g IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, iv_g) FILTER (WHERE iv_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE iv_g IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, iv_g) FILTER (WHERE iv_g IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE iv_g IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, iv_g) FILTER (WHERE iv_g IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE iv_g IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, iv_g) FILTER (WHERE iv_g IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE iv_g IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, iv_g) FILTER (WHERE iv_g IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE iv_g IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'iv_g' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE iv_g IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE iv_g IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, iv_g) FILTER (WHERE iv_g IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(iv_g) FILTER (WHERE iv_g IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE iv_g IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'v' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND v IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND v IS NOT NULL) >= 2 THEN covar_pop(v, n) FILTER (WHERE n IS NOT NULL AND v IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND v IS NOT NULL) * stddev_pop(v) FILTER (WHERE n IS NOT NULL AND v IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'l' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND l IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND l IS NOT NULL) >= 2 THEN covar_pop(l, n) FILTER (WHERE n IS NOT NULL AND l IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND l IS NOT NULL) * stddev_pop(l) FILTER (WHERE n IS NOT NULL AND l IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'd' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND d IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND d IS NOT NULL) >= 2 THEN covar_pop(d, n) FILTER (WHERE n IS NOT NULL AND d IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND d IS NOT NULL) * stddev_pop(d) FILTER (WHERE n IS NOT NULL AND d IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, n) FILTER (WHERE n IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE n IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, n) FILTER (WHERE n IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE n IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, n) FILTER (WHERE n IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE n IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, n) FILTER (WHERE n IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE n IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, n) FILTER (WHERE n IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE n IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, n) FILTER (WHERE n IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE n IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, n) FILTER (WHERE n IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE n IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, n) FILTER (WHERE n IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE n IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, n) FILTER (WHERE n IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE n IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, n) FILTER (WHERE n IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE n IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, n) FILTER (WHERE n IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE n IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, n) FILTER (WHERE n IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE n IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'n' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE n IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE n IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, n) FILTER (WHERE n IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(n) FILTER (WHERE n IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE n IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'l' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND l IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND l IS NOT NULL) >= 2 THEN covar_pop(l, v) FILTER (WHERE v IS NOT NULL AND l IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND l IS NOT NULL) * stddev_pop(l) FILTER (WHERE v IS NOT NULL AND l IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'd' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND d IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND d IS NOT NULL) >= 2 THEN covar_pop(d, v) FILTER (WHERE v IS NOT NULL AND d IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND d IS NOT NULL) * stddev_pop(d) FILTER (WHERE v IS NOT NULL AND d IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, v) FILTER (WHERE v IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE v IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, v) FILTER (WHERE v IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE v IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, v) FILTER (WHERE v IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE v IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, v) FILTER (WHERE v IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE v IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, v) FILTER (WHERE v IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE v IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, v) FILTER (WHERE v IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE v IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, v) FILTER (WHERE v IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE v IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, v) FILTER (WHERE v IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE v IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, v) FILTER (WHERE v IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE v IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, v) FILTER (WHERE v IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE v IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, v) FILTER (WHERE v IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE v IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, v) FILTER (WHERE v IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE v IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'v' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE v IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, v) FILTER (WHERE v IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(v) FILTER (WHERE v IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE v IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'd' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND d IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND d IS NOT NULL) >= 2 THEN covar_pop(d, l) FILTER (WHERE l IS NOT NULL AND d IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND d IS NOT NULL) * stddev_pop(d) FILTER (WHERE l IS NOT NULL AND d IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, l) FILTER (WHERE l IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE l IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, l) FILTER (WHERE l IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE l IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, l) FILTER (WHERE l IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE l IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, l) FILTER (WHERE l IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE l IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, l) FILTER (WHERE l IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE l IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, l) FILTER (WHERE l IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE l IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, l) FILTER (WHERE l IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE l IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, l) FILTER (WHERE l IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE l IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, l) FILTER (WHERE l IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE l IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, l) FILTER (WHERE l IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE l IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, l) FILTER (WHERE l IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE l IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, l) FILTER (WHERE l IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE l IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'l' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE l IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE l IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, l) FILTER (WHERE l IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(l) FILTER (WHERE l IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE l IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'i' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND i IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND i IS NOT NULL) >= 2 THEN covar_pop(i, d) FILTER (WHERE d IS NOT NULL AND i IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND i IS NOT NULL) * stddev_pop(i) FILTER (WHERE d IS NOT NULL AND i IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, d) FILTER (WHERE d IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE d IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, d) FILTER (WHERE d IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE d IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, d) FILTER (WHERE d IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE d IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, d) FILTER (WHERE d IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE d IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, d) FILTER (WHERE d IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE d IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, d) FILTER (WHERE d IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE d IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, d) FILTER (WHERE d IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE d IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, d) FILTER (WHERE d IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE d IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, d) FILTER (WHERE d IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE d IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, d) FILTER (WHERE d IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE d IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, d) FILTER (WHERE d IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE d IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'd' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE d IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, d) FILTER (WHERE d IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(d) FILTER (WHERE d IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE d IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'e' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND e IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND e IS NOT NULL) >= 2 THEN covar_pop(e, i) FILTER (WHERE i IS NOT NULL AND e IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND e IS NOT NULL) * stddev_pop(e) FILTER (WHERE i IS NOT NULL AND e IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, i) FILTER (WHERE i IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE i IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, i) FILTER (WHERE i IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE i IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, i) FILTER (WHERE i IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE i IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, i) FILTER (WHERE i IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE i IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, i) FILTER (WHERE i IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE i IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, i) FILTER (WHERE i IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE i IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, i) FILTER (WHERE i IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE i IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, i) FILTER (WHERE i IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE i IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, i) FILTER (WHERE i IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE i IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, i) FILTER (WHERE i IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE i IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'i' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE i IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, i) FILTER (WHERE i IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(i) FILTER (WHERE i IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE i IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'b' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND b IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND b IS NOT NULL) >= 2 THEN covar_pop(b, e) FILTER (WHERE e IS NOT NULL AND b IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND b IS NOT NULL) * stddev_pop(b) FILTER (WHERE e IS NOT NULL AND b IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, e) FILTER (WHERE e IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE e IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, e) FILTER (WHERE e IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE e IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, e) FILTER (WHERE e IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE e IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, e) FILTER (WHERE e IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE e IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, e) FILTER (WHERE e IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE e IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, e) FILTER (WHERE e IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE e IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, e) FILTER (WHERE e IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE e IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, e) FILTER (WHERE e IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE e IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, e) FILTER (WHERE e IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE e IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'e' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE e IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, e) FILTER (WHERE e IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(e) FILTER (WHERE e IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE e IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 't' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL) >= 2 THEN covar_pop(t, b) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL) * stddev_pop(t) FILTER (WHERE b IS NOT NULL AND t IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, b) FILTER (WHERE b IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE b IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, b) FILTER (WHERE b IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE b IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, b) FILTER (WHERE b IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE b IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, b) FILTER (WHERE b IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE b IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, b) FILTER (WHERE b IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE b IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, b) FILTER (WHERE b IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE b IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, b) FILTER (WHERE b IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE b IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, b) FILTER (WHERE b IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE b IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'b' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE b IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, b) FILTER (WHERE b IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(b) FILTER (WHERE b IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE b IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'lo_code' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND lo_code IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND lo_code IS NOT NULL) >= 2 THEN covar_pop(lo_code, t) FILTER (WHERE t IS NOT NULL AND lo_code IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND lo_code IS NOT NULL) * stddev_pop(lo_code) FILTER (WHERE t IS NOT NULL AND lo_code IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, t) FILTER (WHERE t IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE t IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, t) FILTER (WHERE t IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE t IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, t) FILTER (WHERE t IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE t IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, t) FILTER (WHERE t IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE t IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, t) FILTER (WHERE t IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE t IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, t) FILTER (WHERE t IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE t IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, t) FILTER (WHERE t IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE t IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 't' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE t IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, t) FILTER (WHERE t IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(t) FILTER (WHERE t IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE t IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'lo_comment' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND lo_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND lo_comment IS NOT NULL) >= 2 THEN covar_pop(lo_comment, lo_code) FILTER (WHERE lo_code IS NOT NULL AND lo_comment IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND lo_comment IS NOT NULL) * stddev_pop(lo_comment) FILTER (WHERE lo_code IS NOT NULL AND lo_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, lo_code) FILTER (WHERE lo_code IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE lo_code IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, lo_code) FILTER (WHERE lo_code IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE lo_code IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, lo_code) FILTER (WHERE lo_code IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE lo_code IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, lo_code) FILTER (WHERE lo_code IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE lo_code IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, lo_code) FILTER (WHERE lo_code IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE lo_code IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, lo_code) FILTER (WHERE lo_code IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE lo_code IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_code' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE lo_code IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_code IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, lo_code) FILTER (WHERE lo_code IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(lo_code) FILTER (WHERE lo_code IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE lo_code IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_comment' AS feature_a, 'lo_blank' AS feature_b, count(*) FILTER (WHERE lo_comment IS NOT NULL AND lo_blank IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_comment IS NOT NULL AND lo_blank IS NOT NULL) >= 2 THEN covar_pop(lo_blank, lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND lo_blank IS NOT NULL) / nullif(stddev_pop(lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND lo_blank IS NOT NULL) * stddev_pop(lo_blank) FILTER (WHERE lo_comment IS NOT NULL AND lo_blank IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_comment' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE lo_comment IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_comment IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE lo_comment IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_comment' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE lo_comment IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_comment IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE lo_comment IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_comment' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE lo_comment IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_comment IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE lo_comment IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_comment' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE lo_comment IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_comment IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE lo_comment IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_comment' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE lo_comment IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_comment IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE lo_comment IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_comment' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE lo_comment IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_comment IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(lo_comment) FILTER (WHERE lo_comment IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE lo_comment IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_blank' AS feature_a, 'loc_code_and_comment' AS feature_b, count(*) FILTER (WHERE lo_blank IS NOT NULL AND loc_code_and_comment IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_blank IS NOT NULL AND loc_code_and_comment IS NOT NULL) >= 2 THEN covar_pop(loc_code_and_comment, lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND loc_code_and_comment IS NOT NULL) / nullif(stddev_pop(lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND loc_code_and_comment IS NOT NULL) * stddev_pop(loc_code_and_comment) FILTER (WHERE lo_blank IS NOT NULL AND loc_code_and_comment IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_blank' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE lo_blank IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_blank IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE lo_blank IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_blank' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE lo_blank IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_blank IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE lo_blank IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_blank' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE lo_blank IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_blank IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE lo_blank IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_blank' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE lo_blank IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_blank IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE lo_blank IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'lo_blank' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE lo_blank IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE lo_blank IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(lo_blank) FILTER (WHERE lo_blank IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE lo_blank IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc_code_and_comment' AS feature_a, 'uniq_op' AS feature_b, count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_op IS NOT NULL) >= 2 THEN covar_pop(uniq_op, loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_op IS NOT NULL) / nullif(stddev_pop(loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_op IS NOT NULL) * stddev_pop(uniq_op) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc_code_and_comment' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE loc_code_and_comment IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc_code_and_comment' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc_code_and_comment' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE loc_code_and_comment IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'loc_code_and_comment' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE loc_code_and_comment IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(loc_code_and_comment) FILTER (WHERE loc_code_and_comment IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE loc_code_and_comment IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'uniq_op' AS feature_a, 'uniq_opnd' AS feature_b, count(*) FILTER (WHERE uniq_op IS NOT NULL AND uniq_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE uniq_op IS NOT NULL AND uniq_opnd IS NOT NULL) >= 2 THEN covar_pop(uniq_opnd, uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND uniq_opnd IS NOT NULL) / nullif(stddev_pop(uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND uniq_opnd IS NOT NULL) * stddev_pop(uniq_opnd) FILTER (WHERE uniq_op IS NOT NULL AND uniq_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'uniq_op' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE uniq_op IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE uniq_op IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE uniq_op IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'uniq_op' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE uniq_op IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE uniq_op IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE uniq_op IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'uniq_op' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE uniq_op IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE uniq_op IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(uniq_op) FILTER (WHERE uniq_op IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE uniq_op IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'uniq_opnd' AS feature_a, 'total_op' AS feature_b, count(*) FILTER (WHERE uniq_opnd IS NOT NULL AND total_op IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE uniq_opnd IS NOT NULL AND total_op IS NOT NULL) >= 2 THEN covar_pop(total_op, uniq_opnd) FILTER (WHERE uniq_opnd IS NOT NULL AND total_op IS NOT NULL) / nullif(stddev_pop(uniq_opnd) FILTER (WHERE uniq_opnd IS NOT NULL AND total_op IS NOT NULL) * stddev_pop(total_op) FILTER (WHERE uniq_opnd IS NOT NULL AND total_op IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'uniq_opnd' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE uniq_opnd IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE uniq_opnd IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, uniq_opnd) FILTER (WHERE uniq_opnd IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(uniq_opnd) FILTER (WHERE uniq_opnd IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE uniq_opnd IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'uniq_opnd' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE uniq_opnd IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE uniq_opnd IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, uniq_opnd) FILTER (WHERE uniq_opnd IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(uniq_opnd) FILTER (WHERE uniq_opnd IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE uniq_opnd IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'total_op' AS feature_a, 'total_opnd' AS feature_b, count(*) FILTER (WHERE total_op IS NOT NULL AND total_opnd IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE total_op IS NOT NULL AND total_opnd IS NOT NULL) >= 2 THEN covar_pop(total_opnd, total_op) FILTER (WHERE total_op IS NOT NULL AND total_opnd IS NOT NULL) / nullif(stddev_pop(total_op) FILTER (WHERE total_op IS NOT NULL AND total_opnd IS NOT NULL) * stddev_pop(total_opnd) FILTER (WHERE total_op IS NOT NULL AND total_opnd IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'total_op' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE total_op IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE total_op IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, total_op) FILTER (WHERE total_op IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(total_op) FILTER (WHERE total_op IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE total_op IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
UNION ALL SELECT 'total_opnd' AS feature_a, 'branch_count' AS feature_b, count(*) FILTER (WHERE total_opnd IS NOT NULL AND branch_count IS NOT NULL) AS n_pairs, CASE WHEN count(*) FILTER (WHERE total_opnd IS NOT NULL AND branch_count IS NOT NULL) >= 2 THEN covar_pop(branch_count, total_opnd) FILTER (WHERE total_opnd IS NOT NULL AND branch_count IS NOT NULL) / nullif(stddev_pop(total_opnd) FILTER (WHERE total_opnd IS NOT NULL AND branch_count IS NOT NULL) * stddev_pop(branch_count) FILTER (WHERE total_opnd IS NOT NULL AND branch_count IS NOT NULL), 0) END AS r FROM L
