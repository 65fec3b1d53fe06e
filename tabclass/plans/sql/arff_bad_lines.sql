WITH c AS (SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM arff_lines),
k AS (SELECT *, (t = '' OR starts_with(t, '%')) AS skip, starts_with(lower(t), '@attribute') AS is_attr, starts_with(lower(t), '@data') AS is_data FROM c),
ds AS (SELECT file_name, min(line_no) AS data_at FROM k WHERE NOT skip AND is_data GROUP BY file_name),
atl AS (SELECT k.file_name, k.line_no, k.t FROM k LEFT JOIN ds USING (file_name) WHERE NOT skip AND is_attr AND (data_at IS NULL OR line_no < data_at)),
sc0 AS (SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT AS position,
        coalesce(nullif(regexp_extract(t, '(?i)^@attribute\s+(?:''([^'']*)''|"([^"]*)"|(\S+))\s*(.*)$', 1), ''), nullif(regexp_extract(t, '(?i)^@attribute\s+(?:''([^'']*)''|"([^"]*)"|(\S+))\s*(.*)$', 2), ''), nullif(regexp_extract(t, '(?i)^@attribute\s+(?:''([^'']*)''|"([^"]*)"|(\S+))\s*(.*)$', 3), '')) AS attribute,
        regexp_replace(regexp_extract(t, '(?i)^@attribute\s+(?:''([^'']*)''|"([^"]*)"|(\S+))\s*(.*)$', 4), '^\s+|\s+$', '', 'g') AS declared_type FROM atl),
sch AS (SELECT file_name, position, attribute, declared_type, position = max(position) OVER (PARTITION BY file_name) AS is_label,
        CASE WHEN position = max(position) OVER (PARTITION BY file_name) THEN 'defects' ELSE attribute END AS column_name FROM sc0),
na AS (SELECT file_name, count(*)::INT AS n_attributes FROM sch GROUP BY file_name),
rec AS (SELECT k.file_name, k.line_no, k.line,
        list_transform(regexp_extract_all(',' || k.t, ',((?:''[^'']*''|"[^"]*"|[^,''"]|[''"])*)', 1), lambda x: regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^''(.*)''$|^"(.*)"$', '\1\2')) AS tokens,
        coalesce(na.n_attributes, 0) AS n_attributes
        FROM k JOIN ds USING (file_name) LEFT JOIN na USING (file_name) WHERE NOT k.skip AND k.line_no > ds.data_at),
recs AS (SELECT file_name, line_no, line, tokens, len(tokens)::INT AS n_tokens, n_attributes, n_attributes > 0 AND len(tokens) = n_attributes AS valid FROM rec) SELECT file_name, line_no, line, n_tokens, n_attributes, CASE WHEN n_attributes = 0 THEN 'no_attributes' ELSE 'token_count' END AS reason FROM recs WHERE NOT valid
