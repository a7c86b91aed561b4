-- Clean episodes with their client's clean demographics (left join on all three IDs).
WITH real_ep AS (
    SELECT * FROM episodes
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), ep AS (
    SELECT row_id, client_system_id, provider_id, provider_system_id,
        CASE WHEN regexp_full_match(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(Round |R ?)?[1-5]')
             THEN right(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 1) END AS funding_round,
        trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS pre_label,
        pre_score, post_score, reason_for_discharge
    FROM real_ep
), real_cp AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), demo AS (
    SELECT
        trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id,
        trim(regexp_replace(provider_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_id,
        trim(regexp_replace(provider_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_system_id,
        trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS ct,
        trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS gi,
        list_filter(
            list_transform(string_split(race, ','),
                lambda x: trim(regexp_replace(x, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))),
            lambda x: NOT (x IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(x, 'No ') AND ends_with(x, ' Selected')))
        ) AS race_items
    FROM real_cp
    WHERE client_system_id IN (SELECT client_system_id FROM real_cp GROUP BY 1 HAVING count(*) = 1)
), demo_clean AS (
    SELECT client_system_id, provider_id, provider_system_id,
        CASE WHEN ct IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(ct, 'No ') AND ends_with(ct, ' Selected')) THEN NULL ELSE ct END AS client_type,
        CAST(CASE
            WHEN len(race_items) > 1 THEN 88
            WHEN len(race_items) = 1 THEN list_position(
                ['American Indian or Alaska Native', 'Asian', 'Black or African American',
                 'Native Hawaiian or Other Pacific Islander', 'White', 'Other Race',
                 'Middle Eastern or North African'], race_items[1])
        END AS INTEGER) AS race_code,
        CASE WHEN gi IN ('Don''t Know', 'Prefer Not To Answer') OR (starts_with(gi, 'No ') AND ends_with(gi, ' Selected')) THEN NULL ELSE gi END AS gender_identity
    FROM demo
)
SELECT ep.row_id, ep.client_system_id, ep.provider_id, ep.funding_round,
    nullif(trim(regexp_replace(
        CASE WHEN contains(pre_label, 'Initial') THEN replace(pre_label, 'Initial', '')
             ELSE regexp_replace(pre_label, '(?i)follow up (\d+)', '') END,
        ' +', ' ', 'g')), '') AS pre_instrument,
    ep.pre_score, ep.post_score, ep.reason_for_discharge,
    d.client_type, d.race_code, d.gender_identity,
    d.client_system_id IS NOT NULL AS matched
FROM ep
LEFT JOIN demo_clean d
  ON ep.client_system_id = d.client_system_id AND ep.provider_id = d.provider_id
 AND ep.provider_system_id = d.provider_system_id
