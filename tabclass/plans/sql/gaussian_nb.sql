WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1), L AS (SELECT module_id, system_id, CASE WHEN isnan(loc) THEN NULL ELSE loc END AS loc, CASE WHEN isnan(v_g) THEN NULL ELSE v_g END AS v_g, CASE WHEN isnan(ev_g) THEN NULL ELSE ev_g END AS ev_g, CASE WHEN isnan(iv_g) THEN NULL ELSE iv_g END AS iv_g, CASE WHEN isnan(n) THEN NULL ELSE n END AS n, CASE WHEN isnan(v) THEN NULL ELSE v END AS v, CASE WHEN isnan(l) THEN NULL ELSE l END AS l, CASE WHEN isnan(d) THEN NULL ELSE d END AS d, CASE WHEN isnan(i) THEN NULL ELSE i END AS i, CASE WHEN isnan(e) THEN NULL ELSE e END AS e, CASE WHEN isnan(b) THEN NULL ELSE b END AS b, CASE WHEN isnan(t) THEN NULL ELSE t END AS t, CASE WHEN isnan(lo_code) THEN NULL ELSE lo_code END AS lo_code, CASE WHEN isnan(lo_comment) THEN NULL ELSE lo_comment END AS lo_comment, CASE WHEN isnan(lo_blank) THEN NULL ELSE lo_blank END AS lo_blank, CASE WHEN isnan(loc_code_and_comment) THEN NULL ELSE loc_code_and_comment END AS loc_code_and_comment, CASE WHEN regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_op, CASE WHEN regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uniq_opnd, CASE WHEN regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_op, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_op, CASE WHEN regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_opnd, CASE WHEN regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(branch_count, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS branch_count, (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END)::INT AS label FROM snap WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NOT NULL), cc AS (SELECT label, count(*) AS nc FROM L GROUP BY label),
tot AS (SELECT sum(nc) AS n, (sum(nc) + 4) // 5 AS n_test FROM cc),
q0 AS (SELECT label, nc, (n_test * nc) // n AS fl, (n_test * nc) % n AS fr, n_test FROM cc, tot),
q1 AS (SELECT *, row_number() OVER (ORDER BY fr DESC, label) AS rr, n_test - sum(fl) OVER () AS rest FROM q0),
quota AS (SELECT label, fl + CASE WHEN rr <= rest THEN 1 ELSE 0 END AS q FROM q1),
sp AS (SELECT L.*, CASE WHEN row_number() OVER (PARTITION BY L.label ORDER BY ('0x' || substr(md5('42:split:' || CAST(L.module_id AS VARCHAR)), 1, 13))::BIGINT, L.module_id) - 1 < quota.q THEN 'test' ELSE 'train' END AS split
       FROM L JOIN quota USING (label)), pr AS (SELECT count(*) AS rows, count(loc) AS n_loc, avg(loc) AS m_loc, var_pop(loc) AS v_loc, count(v_g) AS n_v_g, avg(v_g) AS m_v_g, var_pop(v_g) AS v_v_g, count(ev_g) AS n_ev_g, avg(ev_g) AS m_ev_g, var_pop(ev_g) AS v_ev_g, count(iv_g) AS n_iv_g, avg(iv_g) AS m_iv_g, var_pop(iv_g) AS v_iv_g, count(n) AS n_n, avg(n) AS m_n, var_pop(n) AS v_n, count(v) AS n_v, avg(v) AS m_v, var_pop(v) AS v_v, count(l) AS n_l, avg(l) AS m_l, var_pop(l) AS v_l, count(d) AS n_d, avg(d) AS m_d, var_pop(d) AS v_d, count(i) AS n_i, avg(i) AS m_i, var_pop(i) AS v_i, count(e) AS n_e, avg(e) AS m_e, var_pop(e) AS v_e, count(b) AS n_b, avg(b) AS m_b, var_pop(b) AS v_b, count(t) AS n_t, avg(t) AS m_t, var_pop(t) AS v_t, count(lo_code) AS n_lo_code, avg(lo_code) AS m_lo_code, var_pop(lo_code) AS v_lo_code, count(lo_comment) AS n_lo_comment, avg(lo_comment) AS m_lo_comment, var_pop(lo_comment) AS v_lo_comment, count(lo_blank) AS n_lo_blank, avg(lo_blank) AS m_lo_blank, var_pop(lo_blank) AS v_lo_blank, count(loc_code_and_comment) AS n_loc_code_and_comment, avg(loc_code_and_comment) AS m_loc_code_and_comment, var_pop(loc_code_and_comment) AS v_loc_code_and_comment, count(uniq_op) AS n_uniq_op, avg(uniq_op) AS m_uniq_op, var_pop(uniq_op) AS v_uniq_op, count(uniq_opnd) AS n_uniq_opnd, avg(uniq_opnd) AS m_uniq_opnd, var_pop(uniq_opnd) AS v_uniq_opnd, count(total_op) AS n_total_op, avg(total_op) AS m_total_op, var_pop(total_op) AS v_total_op, count(total_opnd) AS n_total_opnd, avg(total_opnd) AS m_total_opnd, var_pop(total_opnd) AS v_total_opnd, count(branch_count) AS n_branch_count, avg(branch_count) AS m_branch_count, var_pop(branch_count) AS v_branch_count FROM (SELECT * FROM sp WHERE split = 'train')), sc AS (SELECT module_id, split, label, CASE WHEN n_loc = 0 THEN NULL ELSE (coalesce(loc, m_loc) - m_loc) / (CASE WHEN n_loc = 0 THEN 1.0 WHEN sqrt(v_loc * n_loc / rows) > 0 THEN sqrt(v_loc * n_loc / rows) ELSE 1.0 END) END AS loc, CASE WHEN n_v_g = 0 THEN NULL ELSE (coalesce(v_g, m_v_g) - m_v_g) / (CASE WHEN n_v_g = 0 THEN 1.0 WHEN sqrt(v_v_g * n_v_g / rows) > 0 THEN sqrt(v_v_g * n_v_g / rows) ELSE 1.0 END) END AS v_g, CASE WHEN n_ev_g = 0 THEN NULL ELSE (coalesce(ev_g, m_ev_g) - m_ev_g) / (CASE WHEN n_ev_g = 0 THEN 1.0 WHEN sqrt(v_ev_g * n_ev_g / rows) > 0 THEN sqrt(v_ev_g * n_ev_g / rows) ELSE 1.0 END) END AS ev_g, CASE WHEN n_iv_g = 0 THEN NULL ELSE (coalesce(iv_g, m_iv_g) - m_iv_g) / (CASE WHEN n_iv_g = 0 THEN 1.0 WHEN sqrt(v_iv_g * n_iv_g / rows) > 0 THEN sqrt(v_iv_g * n_iv_g / rows) ELSE 1.0 END) END AS iv_g, CASE WHEN n_n = 0 THEN NULL ELSE (coalesce(n, m_n) - m_n) / (CASE WHEN n_n = 0 THEN 1.0 WHEN sqrt(v_n * n_n / rows) > 0 THEN sqrt(v_n * n_n / rows) ELSE 1.0 END) END AS n, CASE WHEN n_v = 0 THEN NULL ELSE (coalesce(v, m_v) - m_v) / (CASE WHEN n_v = 0 THEN 1.0 WHEN sqrt(v_v * n_v / rows) > 0 THEN sqrt(v_v * n_v / rows) ELSE 1.0 END) END AS v, CASE WHEN n_l = 0 THEN NULL ELSE (coalesce(l, m_l) - m_l) / (CASE WHEN n_l = 0 THEN 1.0 WHEN sqrt(v_l * n_l / rows) > 0 THEN sqrt(v_l * n_l / rows) ELSE 1.0 END) END AS l, CASE WHEN n_d = 0 THEN NULL ELSE (coalesce(d, m_d) - m_d) / (CASE WHEN n_d = 0 THEN 1.0 WHEN sqrt(v_d * n_d / rows) > 0 THEN sqrt(v_d * n_d / rows) ELSE 1.0 END) END AS d, CASE WHEN n_i = 0 THEN NULL ELSE (coalesce(i, m_i) - m_i) / (CASE WHEN n_i = 0 THEN 1.0 WHEN sqrt(v_i * n_i / rows) > 0 THEN sqrt(v_i * n_i / rows) ELSE 1.0 END) END AS i, CASE WHEN n_e = 0 THEN NULL ELSE (coalesce(e, m_e) - m_e) / (CASE WHEN n_e = 0 THEN 1.0 WHEN sqrt(v_e * n_e / rows) > 0 THEN sqrt(v_e * n_e / rows) ELSE 1.0 END) END AS e, CASE WHEN n_b = 0 THEN NULL ELSE (coalesce(b, m_b) - m_b) / (CASE WHEN n_b = 0 THEN 1.0 WHEN sqrt(v_b * n_b / rows) > 0 THEN sqrt(v_b * n_b / rows) ELSE 1.0 END) END AS b, CASE WHEN n_t = 0 THEN NULL ELSE (coalesce(t, m_t) - m_t) / (CASE WHEN n_t = 0 THEN 1.0 WHEN sqrt(v_t * n_t / rows) > 0 THEN sqrt(v_t * n_t / rows) ELSE 1.0 END) END AS t, CASE WHEN n_lo_code = 0 THEN NULL ELSE (coalesce(lo_code, m_lo_code) - m_lo_code) / (CASE WHEN n_lo_code = 0 THEN 1.0 WHEN sqrt(v_lo_code * n_lo_code / rows) > 0 THEN sqrt(v_lo_code * n_lo_code / rows) ELSE 1.0 END) END AS lo_code, CASE WHEN n_lo_comment = 0 THEN NULL ELSE (coalesce(lo_comment, m_lo_comment) - m_lo_comment) / (CASE WHEN n_lo_comment = 0 THEN 1.0 WHEN sqrt(v_lo_comment * n_lo_comment / rows) > 0 THEN sqrt(v_lo_comment * n_lo_comment / rows) ELSE 1.0 END) END AS lo_comment, CASE WHEN n_lo_blank = 0 THEN NULL ELSE (coalesce(lo_blank, m_lo_blank) - m_lo_blank) / (CASE WHEN n_lo_blank = 0 THEN 1.0 WHEN sqrt(v_lo_blank * n_lo_blank / rows) > 0 THEN sqrt(v_lo_blank * n_lo_blank / rows) ELSE 1.0 END) END AS lo_blank, CASE WHEN n_loc_code_and_comment = 0 THEN NULL ELSE (coalesce(loc_code_and_comment, m_loc_code_and_comment) - m_loc_code_and_comment) / (CASE WHEN n_loc_code_and_comment = 0 THEN 1.0 WHEN sqrt(v_loc_code_and_comment * n_loc_code_and_comment / rows) > 0 THEN sqrt(v_loc_code_and_comment * n_loc_code_and_comment / rows) ELSE 1.0 END) END AS loc_code_and_comment, CASE WHEN n_uniq_op = 0 THEN NULL ELSE (coalesce(uniq_op, m_uniq_op) - m_uniq_op) / (CASE WHEN n_uniq_op = 0 THEN 1.0 WHEN sqrt(v_uniq_op * n_uniq_op / rows) > 0 THEN sqrt(v_uniq_op * n_uniq_op / rows) ELSE 1.0 END) END AS uniq_op, CASE WHEN n_uniq_opnd = 0 THEN NULL ELSE (coalesce(uniq_opnd, m_uniq_opnd) - m_uniq_opnd) / (CASE WHEN n_uniq_opnd = 0 THEN 1.0 WHEN sqrt(v_uniq_opnd * n_uniq_opnd / rows) > 0 THEN sqrt(v_uniq_opnd * n_uniq_opnd / rows) ELSE 1.0 END) END AS uniq_opnd, CASE WHEN n_total_op = 0 THEN NULL ELSE (coalesce(total_op, m_total_op) - m_total_op) / (CASE WHEN n_total_op = 0 THEN 1.0 WHEN sqrt(v_total_op * n_total_op / rows) > 0 THEN sqrt(v_total_op * n_total_op / rows) ELSE 1.0 END) END AS total_op, CASE WHEN n_total_opnd = 0 THEN NULL ELSE (coalesce(total_opnd, m_total_opnd) - m_total_opnd) / (CASE WHEN n_total_opnd = 0 THEN 1.0 WHEN sqrt(v_total_opnd * n_total_opnd / rows) > 0 THEN sqrt(v_total_opnd * n_total_opnd / rows) ELSE 1.0 END) END AS total_opnd, CASE WHEN n_branch_count = 0 THEN NULL ELSE (coalesce(branch_count, m_branch_count) - m_branch_count) / (CASE WHEN n_branch_count = 0 THEN 1.0 WHEN sqrt(v_branch_count * n_branch_count / rows) > 0 THEN sqrt(v_branch_count * n_branch_count / rows) ELSE 1.0 END) END AS branch_count FROM sp, pr), ls AS (SELECT module_id, split, label, feature, value FROM sc UNPIVOT (value FOR feature IN (loc, v_g, ev_g, iv_g, n, v, l, d, i, e, b, t, lo_code, lo_comment, lo_blank, loc_code_and_comment, uniq_op, uniq_opnd, total_op, total_opnd, branch_count))),
nb0 AS (SELECT label, feature, avg(value) AS mean, var_pop(value) AS v FROM ls WHERE split = 'train' GROUP BY ALL),
eps AS (SELECT 1e-9 * max(v) AS eps FROM (SELECT feature, var_pop(value) AS v FROM ls WHERE split = 'train' GROUP BY feature)),
pri AS (SELECT label, count(*)::DOUBLE / sum(count(*)) OVER () AS prior FROM sc WHERE split = 'train' GROUP BY label),
nb AS (SELECT nb0.label, feature, prior, mean, v + eps AS var FROM nb0 JOIN pri USING (label), eps) SELECT label, feature, prior, mean, var FROM nb
