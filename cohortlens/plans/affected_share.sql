-- Percent of each provider's distinct clean clients on the incident list.
WITH clean AS (
    SELECT trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id, trim(regexp_replace(provider_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_id
    FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
      AND client_system_id IN (
        SELECT client_system_id FROM client_profiles
        WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
          AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
        GROUP BY 1 HAVING count(*) = 1)
), clients AS (
    SELECT DISTINCT provider_id, client_system_id FROM clean
)
SELECT provider_id, count(*) AS n_clients,
    count(*) FILTER (WHERE client_system_id IN (SELECT system_client_id FROM incident_clients)) AS n_affected,
    100.0 * count(*) FILTER (WHERE client_system_id IN (SELECT system_client_id FROM incident_clients)) / count(*) AS pct
FROM clients GROUP BY 1
