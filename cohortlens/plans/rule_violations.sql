-- Rows breaking consistency rules across episodes, NOMS forms and profiles.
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
), noms AS (
    SELECT row_id, final_score_score, list_sum([CASE WHEN regexp_full_match(trim(q1_overall_health_score), '\d+(\.0+)?') AND CAST(trim(q1_overall_health_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(q1_overall_health_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x2a_score), '\d+(\.0+)?') AND CAST(trim(x2a_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2a_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x2b_score), '\d+(\.0+)?') AND CAST(trim(x2b_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2b_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x2c_score), '\d+(\.0+)?') AND CAST(trim(x2c_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2c_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x2d_score), '\d+(\.0+)?') AND CAST(trim(x2d_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2d_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x2e_score), '\d+(\.0+)?') AND CAST(trim(x2e_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2e_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x2f_score), '\d+(\.0+)?') AND CAST(trim(x2f_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2f_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x2g_score), '\d+(\.0+)?') AND CAST(trim(x2g_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2g_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x3a_score), '\d+(\.0+)?') AND CAST(trim(x3a_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3a_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x3b_score), '\d+(\.0+)?') AND CAST(trim(x3b_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3b_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x3c_score), '\d+(\.0+)?') AND CAST(trim(x3c_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3c_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x3d_score), '\d+(\.0+)?') AND CAST(trim(x3d_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3d_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x3e_score), '\d+(\.0+)?') AND CAST(trim(x3e_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3e_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x3f_score), '\d+(\.0+)?') AND CAST(trim(x3f_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3f_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x3g_score), '\d+(\.0+)?') AND CAST(trim(x3g_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3g_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x4a_score), '\d+(\.0+)?') AND CAST(trim(x4a_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4a_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x4b_score), '\d+(\.0+)?') AND CAST(trim(x4b_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4b_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x4c_score), '\d+(\.0+)?') AND CAST(trim(x4c_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4c_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x4d_score), '\d+(\.0+)?') AND CAST(trim(x4d_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4d_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x4e_score), '\d+(\.0+)?') AND CAST(trim(x4e_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4e_score) AS DOUBLE) AS INTEGER) END, CASE WHEN regexp_full_match(trim(x4f_score), '\d+(\.0+)?') AND CAST(trim(x4f_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4f_score) AS DOUBLE) AS INTEGER) END]) AS total FROM noms_forms
), real_cp AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), demo AS (
    SELECT trim(regexp_replace(client_system_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS client_system_id, trim(regexp_replace(gender_identity, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS gender_identity,
        trim(regexp_replace(pregnant, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS pregnant
    FROM real_cp
    WHERE client_system_id IN (SELECT client_system_id FROM real_cp GROUP BY 1 HAVING count(*) = 1)
)
SELECT 'episodes' AS source, CAST(row_id AS VARCHAR) AS row_ref, 'worse_flagged_positive' AS rule
FROM ruled WHERE outcome = 'worsened' AND positive_outcomes = 'Yes'
UNION ALL
SELECT 'episodes', CAST(row_id AS VARCHAR), 'instrument_mismatch'
FROM clean_ep e JOIN episodes r USING (row_id)
WHERE e.pre_instrument IS NOT NULL
  AND nullif(trim(regexp_replace(
        CASE WHEN contains(trim(regexp_replace(r.post_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'Initial') THEN replace(trim(regexp_replace(r.post_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'Initial', '')
             ELSE regexp_replace(trim(regexp_replace(r.post_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(?i)follow up (\d+)', '') END,
        ' +', ' ', 'g')), '') <> e.pre_instrument
UNION ALL
SELECT 'noms_forms', CAST(row_id AS VARCHAR), 'total_mismatch'
FROM noms WHERE final_score_score IS NOT NULL AND (total IS NULL OR total <> final_score_score)
UNION ALL
SELECT 'client_profiles', client_system_id, 'pregnant_male'
FROM demo WHERE gender_identity = 'Male' AND pregnant = 'Yes'
