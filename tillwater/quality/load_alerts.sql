SELECT bad.id, bad.table_name, bad.load_timestamp, if(bad.status = 'FAILED', 'failed', 'silent') AS alert,
    good.id AS recovered_by, good.load_timestamp AS recovered_at
FROM load_audit AS bad
LEFT JOIN load_audit AS good
    ON good.table_name = bad.table_name AND good.id > bad.id AND good.status = 'SUCCESS' AND good.rows_loaded > 0
WHERE bad.status = 'FAILED' OR (bad.status = 'SUCCESS' AND bad.rows_loaded = 0)
QUALIFY row_number() OVER (PARTITION BY bad.id ORDER BY good.id) = 1
