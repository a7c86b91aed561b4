-- Platform outcome flag against the rule-based outcome of the episode's own scores.
WITH ep AS (
    SELECT row_id, pre_score, post_score, positive_outcomes,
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
), classified AS (
    SELECT i.positive_outcomes,
        CASE WHEN (CASE WHEN r.higher_is_better THEN post_score - pre_score ELSE pre_score - post_score END) >= r.min_change THEN 'improved'
             WHEN (CASE WHEN r.higher_is_better THEN post_score - pre_score ELSE pre_score - post_score END) <= -r.min_change THEN 'worsened'
             WHEN (CASE WHEN r.higher_is_better THEN post_score - pre_score ELSE pre_score - post_score END) IS NOT NULL THEN 'no_change' END AS outcome
    FROM inst i JOIN outcome_rules r ON i.pre_instrument = r.trimmed_pre_assessment_name
)
SELECT positive_outcomes, outcome, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY positive_outcomes) AS pct_within_flag
FROM classified WHERE outcome IS NOT NULL
GROUP BY 1, 2
