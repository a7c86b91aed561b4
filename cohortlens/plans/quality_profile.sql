-- Data-quality profile of the raw satisfaction export per provider and overall.
WITH s AS (
    SELECT provider_id, client_system_id,
        TRY_CAST(regexp_replace(date_completed, '^(00|29)', '20') AS DATE) AS date,
        coalesce(contains(client_system_id, 'DEMO'), false) OR coalesce(contains(provider_id, 'DEMO'), false) AS is_test
    FROM satisfaction_surveys
), levels AS (
    SELECT provider_id, false AS is_total, client_system_id, date, is_test FROM s
    UNION ALL SELECT NULL, true, client_system_id, date, is_test FROM s
)
SELECT provider_id, is_total, count(*) AS n_rows, count(DISTINCT client_system_id) AS n_clients,
    count(*) FILTER (WHERE date IS NULL) AS n_missing_date,
    100.0 * count(*) FILTER (WHERE date IS NULL) / count(*) AS pct_missing_date,
    count(*) FILTER (WHERE is_test) AS n_test_accounts,
    min(date) AS min_date, max(date) AS max_date
FROM levels GROUP BY 1, 2
