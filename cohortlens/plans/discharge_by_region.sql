-- Successful discharge rate per region through the grantee master and county lookup.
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
), g AS (
    SELECT grant_id, nullif(regexp_replace(provider_id, '[^0-9]', '', 'g'), '') AS digits,
        nullif(regexp_replace(trim(regexp_replace(primary_county, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' County$', ''), '') AS county_name
    FROM grantees
), gr AS (
    SELECT g.grant_id, g.digits, c.region AS county_region FROM g LEFT JOIN county_regions c ON g.county_name = c.county
), provider_region AS (
    SELECT digits, arg_min_null(county_region, grant_id) AS region FROM gr WHERE digits IS NOT NULL GROUP BY 1
), ep AS (
    SELECT e.reason_for_discharge IN ('Mutually agreed cessation of treatment (Successful Completion)', 'Clinically referred out') AS success, pr.region
    FROM clean_ep e LEFT JOIN provider_region pr
      ON nullif(regexp_replace(e.provider_id, '[^0-9]', '', 'g'), '') = pr.digits
    WHERE e.reason_for_discharge IS NOT NULL
), names AS (
    SELECT region, array_to_string(list_sort(list_distinct(list(county))), ', ') AS counties FROM county_regions GROUP BY 1
)
SELECT ep.region, count(*) AS n, count(*) FILTER (WHERE success) AS n_success,
    100.0 * count(*) FILTER (WHERE success) / count(*) AS pct, any_value(names.counties) AS counties
FROM ep LEFT JOIN names ON ep.region = names.region
GROUP BY 1
