WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1) SELECT 'uniq_op' AS column, count(*) FILTER (WHERE regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_number, count(*) FILTER (WHERE regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') = '?') AS n_marker, count(*) FILTER (WHERE (uniq_op IS NULL OR regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') = '')) AS n_empty, count(*) FILTER (WHERE NOT (uniq_op IS NULL OR regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') = '') AND NOT regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') <> '?') AS n_other, count(*) FILTER (WHERE regexp_matches(regexp_replace(uniq_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(uniq_op, '^\s+|\s+$', '', 'g') <> uniq_op) AS n_padded FROM snap
UNION ALL SELECT 'uniq_opnd' AS column, count(*) FILTER (WHERE regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_number, count(*) FILTER (WHERE regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') = '?') AS n_marker, count(*) FILTER (WHERE (uniq_opnd IS NULL OR regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') = '')) AS n_empty, count(*) FILTER (WHERE NOT (uniq_opnd IS NULL OR regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') = '') AND NOT regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') <> '?') AS n_other, count(*) FILTER (WHERE regexp_matches(regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(uniq_opnd, '^\s+|\s+$', '', 'g') <> uniq_opnd) AS n_padded FROM snap
UNION ALL SELECT 'total_op' AS column, count(*) FILTER (WHERE regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_number, count(*) FILTER (WHERE regexp_replace(total_op, '^\s+|\s+$', '', 'g') = '?') AS n_marker, count(*) FILTER (WHERE (total_op IS NULL OR regexp_replace(total_op, '^\s+|\s+$', '', 'g') = '')) AS n_empty, count(*) FILTER (WHERE NOT (total_op IS NULL OR regexp_replace(total_op, '^\s+|\s+$', '', 'g') = '') AND NOT regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(total_op, '^\s+|\s+$', '', 'g') <> '?') AS n_other, count(*) FILTER (WHERE regexp_matches(regexp_replace(total_op, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(total_op, '^\s+|\s+$', '', 'g') <> total_op) AS n_padded FROM snap
UNION ALL SELECT 'total_opnd' AS column, count(*) FILTER (WHERE regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_number, count(*) FILTER (WHERE regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') = '?') AS n_marker, count(*) FILTER (WHERE (total_opnd IS NULL OR regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') = '')) AS n_empty, count(*) FILTER (WHERE NOT (total_opnd IS NULL OR regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') = '') AND NOT regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') <> '?') AS n_other, count(*) FILTER (WHERE regexp_matches(regexp_replace(total_opnd, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(total_opnd, '^\s+|\s+$', '', 'g') <> total_opnd) AS n_padded FROM snap
UNION ALL SELECT 'branch_count' AS column, count(*) FILTER (WHERE regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_number, count(*) FILTER (WHERE regexp_replace(branch_count, '^\s+|\s+$', '', 'g') = '?') AS n_marker, count(*) FILTER (WHERE (branch_count IS NULL OR regexp_replace(branch_count, '^\s+|\s+$', '', 'g') = '')) AS n_empty, count(*) FILTER (WHERE NOT (branch_count IS NULL OR regexp_replace(branch_count, '^\s+|\s+$', '', 'g') = '') AND NOT regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(branch_count, '^\s+|\s+$', '', 'g') <> '?') AS n_other, count(*) FILTER (WHERE regexp_matches(regexp_replace(branch_count, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_replace(branch_count, '^\s+|\s+$', '', 'g') <> branch_count) AS n_padded FROM snap
