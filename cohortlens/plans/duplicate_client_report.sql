-- Client IDs on more than one real profile row, with row and distinct-row counts.
WITH real AS (
    SELECT * EXCLUDE (row_id, exported_at) FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
)
SELECT client_system_id, count(*) AS n_rows,
       count(DISTINCT real) AS n_distinct_rows
FROM real
GROUP BY client_system_id
HAVING count(*) > 1
