-- One notice for each client and provider on the incident list; providers are found by their name in the
-- grantee master, else by another name kept for them.
WITH listed AS (
    SELECT trim(regexp_replace(system_client_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id,
        lower(trim(regexp_replace(provider_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS listed_name,
        coalesce(string_agg(DISTINCT nullif(trim(regexp_replace(location_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), '; '
            ORDER BY nullif(trim(regexp_replace(location_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '')), '') AS locations
    FROM incident_clients GROUP BY 1, 2
), directory AS (
    SELECT lower(trim(regexp_replace(provider_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name,
        max(trim(regexp_replace(provider_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS provider_name,
        CASE WHEN count(DISTINCT nullif(regexp_replace(provider_id, '[^0-9]', '', 'g'), '')) = 1 THEN min(nullif(regexp_replace(provider_id, '[^0-9]', '', 'g'), '')) END AS digits
    FROM grantees GROUP BY 1
), other AS (
    SELECT lower(trim(regexp_replace(official_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name, min(nullif(regexp_replace(provider_id, '[^0-9]', '', 'g'), '')) AS digits
    FROM grantee_names GROUP BY 1 HAVING count(DISTINCT nullif(regexp_replace(provider_id, '[^0-9]', '', 'g'), '')) = 1
), crosswalk AS (
    SELECT o.name, d.provider_name, d.digits
    FROM other o JOIN directory d ON o.digits = d.digits
    WHERE o.name <> '' AND o.name NOT IN (SELECT name FROM directory WHERE name IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY o.name ORDER BY d.name) = 1
), found AS (
    SELECT *, 'direct' AS matched_by FROM directory WHERE name <> ''
    UNION ALL SELECT *, 'crosswalk' FROM crosswalk
), treated AS (
    SELECT trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id, nullif(regexp_replace(provider_id, '[^0-9]', '', 'g'), '') AS digits, bool_or(TRY_CAST(intervention_end AS DATE) IS NULL) AS is_open
    FROM episodes
    WHERE NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO') AND TRY_CAST(intervention_start AS DATE) IS NOT NULL
    GROUP BY 1, 2
), kinds AS (
    SELECT trim(regexp_replace(min(client_system_id), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id, trim(regexp_replace(min(client_type), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_type
    FROM client_profiles
    WHERE NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
    GROUP BY client_profiles.client_system_id HAVING count(*) = 1
)
SELECT l.client_system_id, coalesce(f.provider_name, l.listed_name) AS provider_name,
    CASE WHEN length(f.digits) <= 3 THEN f.digits
         WHEN length(f.digits) <= 5 THEN f.digits[1:3] || '-' || f.digits[4:5]
         ELSE f.digits[1:3] || '-' || f.digits[4:5] || '-' || f.digits[6:] END AS provider_id,
    f.matched_by, l.locations,
    CASE WHEN k.client_type = 'Child (0-15)' THEN 'caregiver' WHEN k.client_type IN ('Youth (16-25)', 'Parent/Caregiver') THEN 'client' END AS addressee,
    coalesce(t.is_open, false) AS in_treatment
FROM listed l
LEFT JOIN found f ON l.listed_name = f.name
LEFT JOIN treated t ON l.client_system_id = t.client_system_id AND f.digits = t.digits
LEFT JOIN kinds k ON l.client_system_id = k.client_system_id
