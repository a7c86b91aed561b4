-- One row per funding round with served, improvement, success and satisfaction indicators.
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
), demo AS (
    SELECT trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id, trim(regexp_replace(provider_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_id,
        trim(regexp_replace(provider_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS provider_system_id,
        CASE WHEN trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IN ('Don''t Know', 'Prefer Not To Answer')
               OR (starts_with(trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'No ') AND ends_with(trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' Selected'))
             THEN NULL ELSE trim(regexp_replace(client_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS client_type
    FROM real_cp
    WHERE client_system_id IN (SELECT client_system_id FROM real_cp GROUP BY 1 HAVING count(*) = 1)
), joined AS (
    SELECT e.*, d.client_type
    FROM clean_ep e LEFT JOIN demo d
      ON e.client_system_id = d.client_system_id AND e.provider_id = d.provider_id
     AND e.provider_system_id = d.provider_system_id
), clean_sat AS (
    SELECT row_id, form, client_system_id, provider_id, date,
        CASE WHEN date IS NOT NULL THEN 'Q' || quarter(date) || ' ' || year(date) END AS quarter_label,
        coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score) AS q1_score,
        (coalesce(coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score), 0) > 0)::INT
          + (coalesce(x2_score, 0) > 0)::INT + (coalesce(x3_score, 0) > 0)::INT + (coalesce(x4_score, 0) > 0)::INT
          + (coalesce(x5_score, 0) > 0)::INT + (coalesce(x6_score, 0) > 0)::INT + (coalesce(x7_score, 0) > 0)::INT
          + (coalesce(x8_score, 0) > 0)::INT AS answered_items,
        coalesce((coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score) IN (4, 5))::INT, 0)
          + coalesce((x2_score IN (4, 5))::INT, 0) + coalesce((x3_score IN (4, 5))::INT, 0) + coalesce((x4_score IN (4, 5))::INT, 0)
          + coalesce((x5_score IN (4, 5))::INT, 0) + coalesce((x6_score IN (4, 5))::INT, 0) + coalesce((x7_score IN (4, 5))::INT, 0)
          + coalesce((x8_score IN (4, 5))::INT, 0) AS satisfied_items,
        preferred_language_response
    FROM (
        SELECT *, TRY_CAST(regexp_replace(date_completed, '^(00|29)', '20') AS DATE) AS date
        FROM satisfaction_surveys
        WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
          AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
    )
), rounds AS (
    SELECT DISTINCT funding_round FROM clean_ep
), served AS (
    SELECT funding_round, count(DISTINCT client_system_id) AS clients_served
    FROM clean_ep WHERE intervention_start IS NOT NULL AND trim(regexp_replace(intervention_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL
    GROUP BY 1
), improved AS (
    SELECT funding_round,
        100.0 * count(*) FILTER (WHERE positive_outcomes = 'Yes') / nullif(count(positive_outcomes), 0) AS pct_improved
    FROM clean_ep
    WHERE intervention_start IS NOT NULL AND intervention_end IS NOT NULL AND reason_for_discharge IS NOT NULL
    GROUP BY 1
), success AS (
    SELECT funding_round, 100.0 * count(*) FILTER (WHERE reason_for_discharge IN ('Mutually agreed cessation of treatment (Successful Completion)', 'Clinically referred out')) / count(*) AS pct_success
    FROM joined WHERE reason_for_discharge IS NOT NULL GROUP BY 1
), client_rounds AS (
    SELECT DISTINCT client_system_id, funding_round FROM clean_ep
), sat AS (
    SELECT cr.funding_round,
        CASE WHEN count(s.q1_score) > 0
             THEN 100.0 * count(*) FILTER (WHERE s.q1_score IN (4, 5)) / count(s.q1_score) END AS pct_top_box,
        100.0 * count(*) FILTER (WHERE s.answered_items > 0 AND s.satisfied_items >= 0.8 * s.answered_items) / count(*) AS pct_composite
    FROM client_rounds cr JOIN clean_sat s ON cr.client_system_id = s.client_system_id
    GROUP BY 1
)
SELECT r.funding_round, sv.clients_served, i.pct_improved, su.pct_success, sa.pct_top_box, sa.pct_composite
FROM rounds r
LEFT JOIN served sv ON r.funding_round IS NOT DISTINCT FROM sv.funding_round
LEFT JOIN improved i ON r.funding_round IS NOT DISTINCT FROM i.funding_round
LEFT JOIN success su ON r.funding_round IS NOT DISTINCT FROM su.funding_round
LEFT JOIN sat sa ON r.funding_round IS NOT DISTINCT FROM sa.funding_round
