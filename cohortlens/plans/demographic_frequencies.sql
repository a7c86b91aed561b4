-- Frequency of each clean demographic field with null as a level, and a total.
WITH real_cp AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), clean_demo AS (
    SELECT trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id, trim(regexp_replace(provider_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_id,
        trim(regexp_replace(provider_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_system_id,
        CASE WHEN trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected')) THEN NULL ELSE trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS client_type, CASE WHEN trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected')) THEN NULL ELSE trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS gender_identity,
        CASE WHEN trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected')) THEN NULL ELSE trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS housing_status, CASE WHEN trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected')) THEN NULL ELSE trim(regexp_replace(urban_rural, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS urban_rural,
        CASE WHEN trim(regexp_replace(insurance_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(trim(regexp_replace(insurance_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(insurance_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected')) THEN NULL ELSE trim(regexp_replace(insurance_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS insurance_status, CASE WHEN trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected')) THEN NULL ELSE trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS preferred_language
    FROM real_cp
    WHERE client_system_id IN (SELECT client_system_id FROM real_cp GROUP BY 1 HAVING count(*) = 1)
), long AS (
    SELECT 'client_type' AS field, client_type AS value FROM clean_demo
    UNION ALL SELECT 'gender_identity', gender_identity FROM clean_demo
    UNION ALL SELECT 'housing_status', housing_status FROM clean_demo
    UNION ALL SELECT 'urban_rural', urban_rural FROM clean_demo
    UNION ALL SELECT 'insurance_status', insurance_status FROM clean_demo
), counted AS (
    SELECT field, value, count(*) AS n FROM long GROUP BY 1, 2
), totals AS (
    SELECT field, sum(n) AS n_all, sum(n) FILTER (WHERE value IS NOT NULL) AS n_valid FROM counted GROUP BY 1
)
SELECT c.field, c.value, c.n, 100.0 * c.n / t.n_all AS percent,
    CASE WHEN c.value IS NOT NULL THEN 100.0 * c.n / t.n_valid END AS valid_percent
FROM counted c JOIN totals t USING (field)
UNION ALL
SELECT field, 'Total', CAST(n_all AS BIGINT), 100.0, 100.0 FROM totals
