-- Typed discharge episodes without test accounts.
WITH real AS (
    SELECT *,
        trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS pre_label,
        trim(regexp_replace(post_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS post_label,
        trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS round_text
    FROM episodes
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), measured AS (
    SELECT *,
        CASE WHEN contains(pre_label, 'Initial') THEN 'Initial'
             WHEN regexp_matches(pre_label, '(?i)follow up (\d+)')
             THEN 'Follow Up ' || regexp_extract(pre_label, '(?i)follow up (\d+)', 1) END AS pre_time,
        nullif(trim(regexp_replace(
            CASE WHEN contains(pre_label, 'Initial') THEN replace(pre_label, 'Initial', '')
                 ELSE regexp_replace(pre_label, '(?i)follow up (\d+)', '') END,
            ' +', ' ', 'g')), '') AS pre_instrument,
        CASE WHEN contains(post_label, 'Initial') THEN 'Initial'
             WHEN regexp_matches(post_label, '(?i)follow up (\d+)')
             THEN 'Follow Up ' || regexp_extract(post_label, '(?i)follow up (\d+)', 1) END AS post_time,
        nullif(trim(regexp_replace(
            CASE WHEN contains(post_label, 'Initial') THEN replace(post_label, 'Initial', '')
                 ELSE regexp_replace(post_label, '(?i)follow up (\d+)', '') END,
            ' +', ' ', 'g')), '') AS post_instrument
    FROM real
)
SELECT
    row_id, client_system_id, provider_id,
    CASE WHEN regexp_full_match(round_text, '(Round |R ?)?[1-5]') THEN right(round_text, 1) END AS funding_round,
    TRY_CAST(intervention_start AS DATE) AS intervention_start,
    TRY_CAST(intervention_end AS DATE) AS intervention_end,
    CASE WHEN regexp_full_match(trim(pre_completion_date), '\d+') THEN DATE '1899-12-30' + CAST(trim(pre_completion_date) AS INTEGER)
         WHEN regexp_full_match(trim(pre_completion_date), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(pre_completion_date), '%m/%d/%y')::DATE
         WHEN regexp_full_match(trim(pre_completion_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(pre_completion_date), '%m/%d/%Y')::DATE
         WHEN regexp_full_match(trim(pre_completion_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(pre_completion_date) AS DATE) END AS pre_completion_date,
    CASE WHEN regexp_full_match(trim(post_completion_date), '\d+') THEN DATE '1899-12-30' + CAST(trim(post_completion_date) AS INTEGER)
         WHEN regexp_full_match(trim(post_completion_date), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(post_completion_date), '%m/%d/%y')::DATE
         WHEN regexp_full_match(trim(post_completion_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(post_completion_date), '%m/%d/%Y')::DATE
         WHEN regexp_full_match(trim(post_completion_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(post_completion_date) AS DATE) END AS post_completion_date,
    pre_time, pre_instrument, post_time, post_instrument,
    CASE WHEN pre_instrument IS NOT NULL AND post_instrument IS NOT NULL THEN pre_instrument = post_instrument END AS same_instrument,
    pre_score, post_score, positive_outcomes, reason_for_discharge
FROM measured
