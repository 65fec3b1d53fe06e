WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1), L AS (SELECT module_id, system_id, CASE WHEN isnan(loc) THEN NULL ELSE loc END AS loc, CASE WHEN isnan(v_g) THEN NULL ELSE v_g END AS v_g, CASE WHEN isnan(ev_g) THEN NULL ELSE ev_g END AS ev_g, CASE WHEN isnan(iv_g) THEN NULL ELSE iv_g END AS iv_g, CASE WHEN isnan(n) THEN NULL ELSE n END AS n, CASE WHEN isnan(v) THEN NULL ELSE v END AS v, CASE WHEN isnan(l) THEN NULL ELSE l END AS l, CASE WHEN isnan(d) THEN NULL ELSE d END AS d, CASE WHEN isnan(i) THEN NULL ELSE i END AS i, CASE WHEN isnan(e) THEN NULL ELSE e END AS e, CASE WHEN isnan(b) THEN NULL ELSE b END AS b, CASE WHEN isnan(t) THEN NULL ELSE t END AS t, CASE WHEN isnan(lo_code) THEN NULL ELSE lo_code END AS lo_code, CASE WHEN isnan(lo_comment) THEN NULL ELSE lo_comment END AS lo_comment, CASE WHEN isnan(lo_blank) THEN NULL ELSE lo_blank END AS lo_blank, CASE WHEN isnan(loc_code_and_comment) THEN NULL ELSE loc_code_and_comment END AS loc_code_and_comment, CASE WHEN regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_op, CASE WHEN regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_opnd, CASE WHEN regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_op, CASE WHEN regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_opnd, CASE WHEN regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(branch_count, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS branch_count, (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END)::INT AS label FROM snap WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NOT NULL), c AS (SELECT count(*) AS rows, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM L)
SELECT 0 AS label, n0 AS n, CASE WHEN rows > 0 THEN 100.0 * n0 / rows END AS pct, CASE WHEN n0 > 0 AND n1 > 0 THEN n0 / n1 END AS imbalance_ratio FROM c
UNION ALL SELECT 1, n1, CASE WHEN rows > 0 THEN 100.0 * n1 / rows END, CASE WHEN n0 > 0 AND n1 > 0 THEN n0 / n1 END FROM c
