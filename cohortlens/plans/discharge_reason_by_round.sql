-- Discharge reason by funding round with margins and column percentages.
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
), ep AS (
    SELECT reason_for_discharge, funding_round FROM clean_ep
    WHERE reason_for_discharge IS NOT NULL AND funding_round IS NOT NULL
), grid AS (
    SELECT r.reason_for_discharge, f.funding_round,
        (SELECT count(*) FROM ep WHERE ep.reason_for_discharge = r.reason_for_discharge AND ep.funding_round = f.funding_round) AS n
    FROM (SELECT DISTINCT reason_for_discharge FROM ep) r, (SELECT DISTINCT funding_round FROM ep) f
), with_margins AS (
    SELECT * FROM grid
    UNION ALL SELECT 'Total', funding_round, sum(n) FROM grid GROUP BY 2
    UNION ALL SELECT reason_for_discharge, 'Total', sum(n) FROM grid GROUP BY 1
    UNION ALL SELECT 'Total', 'Total', sum(n) FROM grid
)
SELECT reason_for_discharge, funding_round, CAST(n AS BIGINT) AS n,
    100.0 * n / (SELECT sum(g.n) FROM grid g WHERE w.funding_round = 'Total' OR g.funding_round = w.funding_round) AS col_pct
FROM with_margins w
