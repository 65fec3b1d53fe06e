WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1), L AS (SELECT module_id, system_id, CASE WHEN isnan(loc) THEN NULL ELSE loc END AS loc, CASE WHEN isnan(v_g) THEN NULL ELSE v_g END AS v_g, CASE WHEN isnan(ev_g) THEN NULL ELSE ev_g END AS ev_g, CASE WHEN isnan(iv_g) THEN NULL ELSE iv_g END AS iv_g, CASE WHEN isnan(n) THEN NULL ELSE n END AS n, CASE WHEN isnan(v) THEN NULL ELSE v END AS v, CASE WHEN isnan(l) THEN NULL ELSE l END AS l, CASE WHEN isnan(d) THEN NULL ELSE d END AS d, CASE WHEN isnan(i) THEN NULL ELSE i END AS i, CASE WHEN isnan(e) THEN NULL ELSE e END AS e, CASE WHEN isnan(b) THEN NULL ELSE b END AS b, CASE WHEN isnan(t) THEN NULL ELSE t END AS t, CASE WHEN isnan(lo_code) THEN NULL ELSE lo_code END AS lo_code, CASE WHEN isnan(lo_comment) THEN NULL ELSE lo_comment END AS lo_comment, CASE WHEN isnan(lo_blank) THEN NULL ELSE lo_blank END AS lo_blank, CASE WHEN isnan(loc_code_and_comment) THEN NULL ELSE loc_code_and_comment END AS loc_code_and_comment, CASE WHEN regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_op, CASE WHEN regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_opnd, CASE WHEN regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_op, CASE WHEN regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_opnd, CASE WHEN regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(branch_count, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS branch_count, (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END)::INT AS label FROM snap WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NOT NULL), lg AS (SELECT module_id, system_id, label, feature, value FROM L UNPIVOT INCLUDE NULLS (value FOR feature IN (loc, v_g, ev_g, iv_g, n, v, l, d, i, e, b, t, lo_code, lo_comment, lo_blank, loc_code_and_comment, uniq_op, uniq_opnd, total_op, total_opnd, branch_count))), q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM lg GROUP BY feature),
fe AS (SELECT feature, q1, q3, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q),
o AS (SELECT lg.feature, count(*) AS rows, count(*) FILTER (WHERE value < lo_fence OR value > hi_fence) AS n_outliers FROM lg JOIN fe USING (feature) GROUP BY lg.feature),
io AS (SELECT (row_number() OVER (ORDER BY n_outliers DESC, feature))::INT AS rank, feature, q1, q3, lo_fence, hi_fence, n_outliers, 100.0 * n_outliers / rows AS pct FROM o JOIN fe USING (feature)),
top AS (SELECT rank, feature FROM io WHERE rank <= 10),
st AS (SELECT feature, avg(value) AS mu, CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS s FROM lg WHERE value IS NOT NULL GROUP BY feature),
z AS (SELECT lg.module_id, lg.feature, lg.value, (lg.value - mu) / s AS z FROM lg JOIN st USING (feature) JOIN top USING (feature) WHERE lg.value IS NOT NULL),
zq AS (SELECT feature, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.5) AS median, quantile_cont(z, 0.75) AS q3 FROM z GROUP BY feature),
wk AS (SELECT z.feature, min(z) FILTER (WHERE z >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, max(z) FILTER (WHERE z <= q3 + 1.5 * (q3 - q1)) AS whisker_hi FROM z JOIN zq USING (feature) GROUP BY z.feature),
bx AS (SELECT top.rank, zq.feature, zq.q1, zq.median, zq.q3, wk.whisker_lo, wk.whisker_hi,
              (SELECT count(*) FROM z WHERE z.feature = zq.feature AND (z.z < wk.whisker_lo OR z.z > wk.whisker_hi)) AS n_fliers
       FROM zq JOIN wk USING (feature) JOIN top USING (feature)) SELECT * FROM bx
