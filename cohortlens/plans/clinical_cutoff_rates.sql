-- Share of discharged episodes in the clinical range at intake and discharge.
WITH clean_ep AS (
    SELECT row_id, client_system_id, provider_id, provider_system_id, intervention_name,
        CASE WHEN regexp_full_match(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(Round |R ?)?[1-5]') THEN right(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 1) END AS funding_round,
        TRY_CAST(intervention_start AS DATE) AS intervention_start,
        TRY_CAST(intervention_end AS DATE) AS intervention_end,
        nullif(trim(regexp_replace(
            CASE WHEN contains(trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'Initial') THEN replace(trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'Initial', '')
                 ELSE regexp_replace(trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(?i)follow up (\d+)', '') END,
            ' +', ' ', 'g')), '') AS pre_instrument,
        pre_score, post_score, positive_outcomes, reason_for_discharge
    FROM episodes
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), real_cp AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), demo_raw AS (
    SELECT trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id, trim(regexp_replace(provider_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_id,
        trim(regexp_replace(provider_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_system_id,
        trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS ct, trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS gi, trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS pl,
        trim(regexp_replace(housing_status, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS hs,
        list_filter(list_transform(string_split(race, ','), lambda x: trim(regexp_replace(x, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))),
            lambda x: NOT (x IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(x, 'No ') AND ends_with(x, ' Selected')))) AS race_items
    FROM real_cp
    WHERE client_system_id IN (SELECT client_system_id FROM real_cp GROUP BY 1 HAVING count(*) = 1)
), demo AS (
    SELECT client_system_id, provider_id, provider_system_id,
        CASE WHEN ct IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(ct, 'No ') AND ends_with(ct, ' Selected')) THEN NULL ELSE ct END AS client_type,
        CASE WHEN gi IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(gi, 'No ') AND ends_with(gi, ' Selected')) THEN NULL ELSE gi END AS gender_identity,
        CASE WHEN pl IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(pl, 'No ') AND ends_with(pl, ' Selected')) THEN NULL ELSE pl END AS preferred_language,
        CASE WHEN hs IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(hs, 'No ') AND ends_with(hs, ' Selected')) THEN NULL ELSE hs END AS housing_status,
        CAST(CASE WHEN len(race_items) > 1 THEN 88
                  WHEN len(race_items) = 1 THEN list_position(
                    ['American Indian or Alaska Native', 'Asian', 'Black or African American',
                     'Native Hawaiian or Other Pacific Islander', 'White', 'Other Race',
                     'Middle Eastern or North African'], race_items[1]) END AS INTEGER) AS race_code
    FROM demo_raw
), joined AS (
    SELECT e.*, d.client_system_id IS NOT NULL AS matched, d.client_type, d.gender_identity,
        d.preferred_language, d.housing_status, d.race_code
    FROM clean_ep e LEFT JOIN demo d
      ON e.client_system_id = d.client_system_id AND e.provider_id = d.provider_id
     AND e.provider_system_id = d.provider_system_id
), cut AS (
    SELECT pre_instrument, client_type, pre_score, post_score,
        CASE WHEN pre_instrument = 'PSC-35' AND client_type = 'Child (0-15)' THEN 24
             WHEN pre_instrument = 'Y-PSC' THEN 28 WHEN pre_instrument = 'YOQ' THEN 29
             WHEN pre_instrument = 'CPSS-5' THEN 31 END AS cutoff
    FROM joined WHERE pre_score IS NOT NULL AND post_score IS NOT NULL
)
SELECT pre_instrument, client_type, count(*) AS n,
    count(*) FILTER (WHERE pre_score >= cutoff) AS n_clinical_pre,
    count(*) FILTER (WHERE post_score >= cutoff) AS n_clinical_post,
    100.0 * count(*) FILTER (WHERE pre_score >= cutoff) / count(*) AS pct_clinical_pre,
    100.0 * count(*) FILTER (WHERE post_score >= cutoff) / count(*) AS pct_clinical_post
FROM cut WHERE cutoff IS NOT NULL
GROUP BY 1, 2
