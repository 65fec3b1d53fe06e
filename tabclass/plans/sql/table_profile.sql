WITH d AS (SELECT row_number() OVER () AS pos, column_name, CASE WHEN column_type = 'DOUBLE' THEN 'double' WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'INTEGER' THEN 'int' WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(column_type) END AS dtype FROM (DESCRIBE modules)), c AS (SELECT count(*) AS n_rows FROM modules)
SELECT pos::INT AS position, column_name AS column, dtype, column_name IN ('loc', 'v_g', 'ev_g', 'iv_g', 'n', 'v', 'l', 'd', 'i', 'e', 'b', 't', 'lo_code', 'lo_comment', 'lo_blank', 'loc_code_and_comment', 'uniq_op', 'uniq_opnd', 'total_op', 'total_opnd', 'branch_count') AS is_feature, n_rows, (SELECT count(*) FROM d)::INT AS n_columns, (SELECT count(*) FROM d WHERE column_name IN ('loc', 'v_g', 'ev_g', 'iv_g', 'n', 'v', 'l', 'd', 'i', 'e', 'b', 't', 'lo_code', 'lo_comment', 'lo_blank', 'loc_code_and_comment', 'uniq_op', 'uniq_opnd', 'total_op', 'total_opnd', 'branch_count'))::INT AS n_features FROM d, c
