-- Per repeated client: each profile column holding more than one value, with the values seen.
WITH real AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), repeated AS (
    SELECT * FROM real
    WHERE client_system_id IN (SELECT client_system_id FROM real GROUP BY 1 HAVING count(*) > 1)
), trimmed AS (
    SELECT * EXCLUDE (exported_at) FROM repeated
), cells AS (
    SELECT * FROM trimmed
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, client_system_id))))
), firsts AS (
    SELECT client_system_id, column_name, coalesce(value, 'NA') AS value, min(row_id) AS first_row
    FROM cells GROUP BY 1, 2, 3
)
SELECT client_system_id, column_name, string_agg(value, ', ' ORDER BY first_row) AS "values"
FROM firsts
GROUP BY 1, 2
HAVING count(*) > 1
