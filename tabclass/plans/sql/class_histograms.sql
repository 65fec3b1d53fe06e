WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1), L AS (SELECT module_id, system_id, CASE WHEN isnan(loc) THEN NULL ELSE loc END AS loc, CASE WHEN isnan(v_g) THEN NULL ELSE v_g END AS v_g, CASE WHEN isnan(ev_g) THEN NULL ELSE ev_g END AS ev_g, CASE WHEN isnan(iv_g) THEN NULL ELSE iv_g END AS iv_g, CASE WHEN isnan(n) THEN NULL ELSE n END AS n, CASE WHEN isnan(v) THEN NULL ELSE v END AS v, CASE WHEN isnan(l) THEN NULL ELSE l END AS l, CASE WHEN isnan(d) THEN NULL ELSE d END AS d, CASE WHEN isnan(i) THEN NULL ELSE i END AS i, CASE WHEN isnan(e) THEN NULL ELSE e END AS e, CASE WHEN isnan(b) THEN NULL ELSE b END AS b, CASE WHEN isnan(t) THEN NULL ELSE t END AS t, CASE WHEN isnan(lo_code) THEN NULL ELSE lo_code END AS lo_code, CASE WHEN isnan(lo_comment) THEN NULL ELSE lo_comment END AS lo_comment, CASE WHEN isnan(lo_blank) THEN NULL ELSE lo_blank END AS lo_blank, CASE WHEN isnan(loc_code_and_comment) THEN NULL ELSE loc_code_and_comment END AS loc_code_and_comment, CASE WHEN regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_op, CASE WHEN regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_opnd, CASE WHEN regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_op, CASE WHEN regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_opnd, CASE WHEN regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(branch_count, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS branch_count, (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END)::INT AS label FROM snap WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NOT NULL), lg AS (SELECT module_id, system_id, label, feature, value FROM L UNPIVOT INCLUDE NULLS (value FOR feature IN (loc, v_g, ev_g, iv_g, n, v, l, d, i, e, b, t, lo_code, lo_comment, lo_blank, loc_code_and_comment, uniq_op, uniq_opnd, total_op, total_opnd, branch_count))),
r0 AS (SELECT feature, label, min(value) AS lo0, max(value) AS hi0, count(*) AS m FROM lg WHERE value IS NOT NULL GROUP BY feature, label),
r AS (SELECT feature, label, m, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
r2 AS (SELECT *, (hi - lo) / 30 AS step FROM r),
x0 AS (SELECT lg.feature, lg.label, value, r2.lo, r2.hi, step, least(floor((value - r2.lo) * (30.0 / (r2.hi - r2.lo))), 29) AS b0 FROM lg JOIN r2 USING (feature, label) WHERE value IS NOT NULL),
x1 AS (SELECT *, CASE WHEN value < (CASE WHEN b0 >= 30 THEN hi ELSE lo + b0 * step END) THEN b0 - 1 ELSE b0 END AS b1 FROM x0),
x2 AS (SELECT feature, label, CASE WHEN value >= (CASE WHEN b1 + 1 >= 30 THEN hi ELSE lo + (b1 + 1) * step END) AND b1 <> 29 THEN b1 + 1 ELSE b1 END AS bin FROM x1),
cnt AS (SELECT feature, label, bin, count(*) AS n FROM x2 GROUP BY ALL),
grid AS (SELECT r2.*, g.bin FROM r2, (SELECT range::INT AS bin FROM range(30)) g)
SELECT grid.feature, grid.label, grid.bin::INT AS bin, CASE WHEN grid.bin >= 30 THEN hi ELSE lo + grid.bin * step END AS lo,
       CASE WHEN grid.bin + 1 >= 30 THEN hi ELSE lo + (grid.bin + 1) * step END AS hi, coalesce(cnt.n, 0)::BIGINT AS n,
       coalesce(cnt.n, 0) / (m * step) AS density
FROM grid LEFT JOIN cnt ON cnt.feature = grid.feature AND cnt.label = grid.label AND cnt.bin = grid.bin
