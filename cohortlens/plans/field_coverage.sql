-- Distinct clients with and without a usable value per demographic field.
WITH real AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), long AS (
    SELECT 'race' AS field, client_system_id, (trim(regexp_replace(race, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL AND trim(regexp_replace(race, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' AND trim(regexp_replace(race, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) NOT IN ('Don''t Know', 'Prefer Not To Answer') AND NOT (starts_with(trim(regexp_replace(race, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(race, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected'))) AS ok FROM real
    UNION ALL SELECT 'ethnicity' AS field, client_system_id, (trim(regexp_replace(ethnicity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL AND trim(regexp_replace(ethnicity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' AND trim(regexp_replace(ethnicity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) NOT IN ('Don''t Know', 'Prefer Not To Answer') AND NOT (starts_with(trim(regexp_replace(ethnicity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(ethnicity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected'))) AS ok FROM real
    UNION ALL SELECT 'gender_identity' AS field, client_system_id, (trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL AND trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' AND trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) NOT IN ('Don''t Know', 'Prefer Not To Answer') AND NOT (starts_with(trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected'))) AS ok FROM real
    UNION ALL SELECT 'preferred_language' AS field, client_system_id, (trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL AND trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' AND trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) NOT IN ('Don''t Know', 'Prefer Not To Answer') AND NOT (starts_with(trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected'))) AS ok FROM real
    UNION ALL SELECT 'housing_status' AS field, client_system_id, (trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL AND trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' AND trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) NOT IN ('Don''t Know', 'Prefer Not To Answer') AND NOT (starts_with(trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected'))) AS ok FROM real
    UNION ALL SELECT 'urban_rural' AS field, client_system_id, (trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL AND trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' AND trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) NOT IN ('Don''t Know', 'Prefer Not To Answer') AND NOT (starts_with(trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected'))) AS ok FROM real
)
SELECT field, count(DISTINCT client_system_id) AS n_clients,
    count(DISTINCT client_system_id) FILTER (WHERE ok) AS n_with,
    count(DISTINCT client_system_id) - count(DISTINCT client_system_id) FILTER (WHERE ok) AS n_without,
    100.0 * count(DISTINCT client_system_id) FILTER (WHERE ok) / count(DISTINCT client_system_id) AS pct_with
FROM long GROUP BY 1
