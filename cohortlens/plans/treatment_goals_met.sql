-- Discharged episodes that completed successfully and improved by the instrument rule.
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
), ruled AS (
    SELECT e.*, r.trimmed_pre_assessment_name IS NULL AS rule_missing,
        CASE WHEN (CASE WHEN r.higher_is_better THEN post_score - pre_score ELSE pre_score - post_score END) >= r.min_change THEN 'improved'
             WHEN (CASE WHEN r.higher_is_better THEN post_score - pre_score ELSE pre_score - post_score END) <= -r.min_change THEN 'worsened'
             WHEN (CASE WHEN r.higher_is_better THEN post_score - pre_score ELSE pre_score - post_score END) IS NOT NULL THEN 'no_change' END AS outcome
    FROM clean_ep e LEFT JOIN outcome_rules r ON e.pre_instrument = r.trimmed_pre_assessment_name
)
SELECT funding_round, count(*) AS n,
       count(*) FILTER (WHERE reason_for_discharge IN ('Mutually agreed cessation of treatment (Successful Completion)', 'Clinically referred out') AND outcome = 'improved') AS n_goals_met,
       100.0 * count(*) FILTER (WHERE reason_for_discharge IN ('Mutually agreed cessation of treatment (Successful Completion)', 'Clinically referred out') AND outcome = 'improved') / count(*) AS pct
FROM ruled WHERE reason_for_discharge IS NOT NULL
GROUP BY 1
