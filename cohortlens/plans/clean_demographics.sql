-- One clean row per real client of the client profile export.
WITH real AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), single AS (
    SELECT * FROM real
    WHERE client_system_id IN (SELECT client_system_id FROM real GROUP BY 1 HAVING count(*) = 1)
), squished AS (
    SELECT
        trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id,
        trim(regexp_replace(provider_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_id,
        trim(regexp_replace(provider_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_system_id,
        list_filter(
            list_transform(string_split(race, ','),
                lambda x: trim(regexp_replace(x, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))),
            lambda x: NOT (x IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(x, 'No ') AND ends_with(x, ' Selected')))
        ) AS race_items,
        trim(regexp_replace(ethnicity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS ethnicity,
        trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_type,
        trim(regexp_replace(age_at_start_of_treatment_in_years, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS age_at_start_of_treatment_in_years,
        trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS gender_identity,
        trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS preferred_language,
        trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS housing_status
    FROM single
)
SELECT
    client_system_id, provider_id, provider_system_id,
    CASE WHEN len(race_items) > 0 THEN array_to_string(race_items, ',') END AS race_clean,
    CASE WHEN len(race_items) > 0 THEN CAST(len(race_items) AS INTEGER) END AS race_count,
    CAST(CASE
        WHEN len(race_items) > 1 THEN 88
        WHEN len(race_items) = 1 THEN list_position(
            ['American Indian or Alaska Native', 'Asian', 'Black or African American',
             'Native Hawaiian or Other Pacific Islander', 'White', 'Other Race',
             'Middle Eastern or North African'], race_items[1])
    END AS INTEGER) AS race_code,
    CASE WHEN ethnicity IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(ethnicity, 'No ') AND ends_with(ethnicity, ' Selected')) THEN NULL ELSE ethnicity END AS ethnicity,
    CASE WHEN client_type IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(client_type, 'No ') AND ends_with(client_type, ' Selected')) THEN NULL ELSE client_type END AS client_type,
    CASE WHEN age_at_start_of_treatment_in_years IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(age_at_start_of_treatment_in_years, 'No ') AND ends_with(age_at_start_of_treatment_in_years, ' Selected')) THEN NULL ELSE age_at_start_of_treatment_in_years END AS age_at_start_of_treatment_in_years,
    CASE WHEN gender_identity IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(gender_identity, 'No ') AND ends_with(gender_identity, ' Selected')) THEN NULL ELSE gender_identity END AS gender_identity,
    CASE WHEN preferred_language IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(preferred_language, 'No ') AND ends_with(preferred_language, ' Selected')) THEN NULL ELSE preferred_language END AS preferred_language,
    CASE WHEN housing_status IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(housing_status, 'No ') AND ends_with(housing_status, ' Selected')) THEN NULL ELSE housing_status END AS housing_status
FROM squished
