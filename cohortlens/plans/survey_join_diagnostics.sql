-- Surveys matching an episode under ever stricter keys, and the most unmatched providers.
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
), flags AS (
    SELECT s.provider_id,
        EXISTS (SELECT 1 FROM clean_ep e WHERE e.client_system_id = s.client_system_id) AS m1,
        EXISTS (SELECT 1 FROM clean_ep e WHERE e.client_system_id = s.client_system_id
                                          AND e.provider_id = s.provider_id) AS m2,
        EXISTS (SELECT 1 FROM clean_ep e WHERE e.client_system_id = s.client_system_id
                                          AND e.provider_id = s.provider_id
                                          AND e.provider_system_id = sv.provider_system_id) AS m3
    FROM clean_sat s JOIN satisfaction_surveys sv ON s.row_id = sv.row_id
), summary AS (
    SELECT 'client' AS key_set, NULL::VARCHAR AS provider_id, count(*) AS n_surveys, count(*) FILTER (WHERE m1) AS n_matched FROM flags
    UNION ALL SELECT 'client_provider', NULL, count(*), count(*) FILTER (WHERE m2) FROM flags
    UNION ALL SELECT 'client_provider_system', NULL, count(*), count(*) FILTER (WHERE m3) FROM flags
), top_unmatched AS (
    SELECT 'top_unmatched' AS key_set, provider_id, NULL::BIGINT AS n_surveys, count(*) AS n_matched, NULL::DOUBLE AS pct
    FROM flags WHERE NOT m3 GROUP BY provider_id
    ORDER BY n_matched DESC, provider_id ASC NULLS LAST LIMIT 10
)
SELECT key_set, provider_id, n_surveys, n_matched, 100.0 * n_matched / n_surveys AS pct FROM summary
UNION ALL
SELECT * FROM top_unmatched
