-- Added, removed and changed profile cells between the mid-2025 and the current export.
WITH old_snap AS (
    SELECT * EXCLUDE (exported_at, row_id) FROM (
        SELECT *, row_number() OVER (PARTITION BY client_system_id ORDER BY exported_at DESC, row_id DESC) AS rn
        FROM client_profiles WHERE exported_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ) WHERE rn = 1
), new_snap AS (
    SELECT * EXCLUDE (exported_at, row_id) FROM (
        SELECT *, row_number() OVER (PARTITION BY client_system_id ORDER BY exported_at DESC, row_id DESC) AS rn
        FROM client_profiles
    ) WHERE rn = 1
), old_cells AS (
    SELECT client_system_id, column_name, value FROM (SELECT * EXCLUDE (rn) FROM old_snap)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (client_system_id))))
), new_cells AS (
    SELECT client_system_id, column_name, value FROM (SELECT * EXCLUDE (rn) FROM new_snap)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (client_system_id))))
)
SELECT client_system_id, 'added' AS change, NULL::VARCHAR AS column_name, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM new_snap WHERE client_system_id NOT IN (SELECT client_system_id FROM old_snap)
UNION ALL
SELECT client_system_id, 'removed', NULL, NULL, NULL
FROM old_snap WHERE client_system_id NOT IN (SELECT client_system_id FROM new_snap)
UNION ALL
SELECT o.client_system_id, 'changed', o.column_name, o.value, n.value
FROM old_cells o JOIN new_cells n ON o.client_system_id = n.client_system_id AND o.column_name = n.column_name
WHERE o.value IS DISTINCT FROM n.value
