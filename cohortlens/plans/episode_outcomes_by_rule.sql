-- Each clean episode's change classified by its instrument's direction and minimum change.
WITH ep AS (
    SELECT row_id, pre_score, post_score,
        trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS pre_label
    FROM episodes
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), inst AS (
    SELECT *, nullif(trim(regexp_replace(
            CASE WHEN contains(pre_label, 'Initial') THEN replace(pre_label, 'Initial', '')
                 ELSE regexp_replace(pre_label, '(?i)follow up (\d+)', '') END,
            ' +', ' ', 'g')), '') AS pre_instrument
    FROM ep
), changed AS (
    SELECT i.*, r.min_change, r.trimmed_pre_assessment_name IS NULL AS rule_missing,
        CASE WHEN r.higher_is_better THEN post_score - pre_score ELSE pre_score - post_score END AS change
    FROM inst i LEFT JOIN outcome_rules r ON i.pre_instrument = r.trimmed_pre_assessment_name
)
SELECT row_id, pre_instrument, pre_score, post_score,
    CASE WHEN rule_missing OR change IS NULL THEN NULL
         WHEN change >= min_change THEN 'improved'
         WHEN change <= -min_change THEN 'worsened'
         ELSE 'no_change' END AS outcome,
    rule_missing
FROM changed
