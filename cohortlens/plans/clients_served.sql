-- Episodes and distinct clients served per funding round.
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
)
SELECT funding_round, count(*) AS n_episodes, count(DISTINCT client_system_id) AS n_clients,
       count(intervention_end) AS n_discharged
FROM clean_ep
WHERE intervention_start IS NOT NULL AND trim(regexp_replace(intervention_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) IS NOT NULL
GROUP BY 1
