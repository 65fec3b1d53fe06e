WITH snap AS (SELECT * FROM modules QUALIFY row_number() OVER (PARTITION BY module_id ORDER BY measured_at DESC) = 1) SELECT module_id, system_id, defects AS raw_label, CASE WHEN defects IS NULL OR regexp_replace(defects, '^\s+|\s+$', '', 'g') = '' THEN 'missing' ELSE 'unmapped' END AS reason FROM snap WHERE (CASE WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('true', '1') THEN 1 WHEN lower(regexp_replace(defects, '^\s+|\s+$', '', 'g')) IN ('false', '0') THEN 0 END) IS NULL
