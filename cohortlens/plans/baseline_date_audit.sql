-- For discordant PHQ-9 clients, how late the discharge baseline is after their earliest form.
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
), pairs AS (
WITH forms AS (
    SELECT row_id, client_system_id, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'PHQ-9'
), items AS (
    SELECT row_id, client_system_id, date,
        list_transform(range(1, 10), lambda i:
            CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))
                WHEN 'not at all' THEN 0 WHEN 'several days' THEN 1
                WHEN 'more than half the days' THEN 2 WHEN 'nearly every day' THEN 3 END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), scored AS (
    SELECT row_id, client_system_id, date,
        CASE WHEN 9 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2
             THEN CAST(coalesce(list_sum(v), 0) AS DOUBLE) END AS score
    FROM items
), banded AS (
    SELECT *, CASE WHEN score <= 4 THEN 'minimal' WHEN score <= 9 THEN 'mild' WHEN score <= 14 THEN 'moderate'
                   WHEN score <= 19 THEN 'moderately severe' WHEN score IS NOT NULL THEN 'severe' END AS band
    FROM scored
), paired AS (
    SELECT client_system_id, count(*) AS n_assessments,
        arg_min({'date': date, 'score': score, 'band': band}, (date, row_id)) AS a,
        arg_max({'date': date, 'score': score, 'band': band}, (date, row_id)) AS b
    FROM banded GROUP BY 1 HAVING count(*) >= 2
)
SELECT client_system_id, n_assessments,
    a.date AS initial_date, a.score AS initial_score, a.band AS initial_band,
    b.date AS follow_up_date, b.score AS follow_up_score, b.band AS follow_up_band,
    CAST(b.date - a.date AS INTEGER) AS days_since_initial,
    CAST(-sign(b.score - a.score) AS INTEGER) AS positive_outcome,
    b.score - a.score AS score_change,
    'Q' || quarter(a.date) || ' ' || year(a.date) AS initial_quarter,
    'Q' || quarter(b.date) || ' ' || year(b.date) AS follow_up_quarter
FROM paired
), discharge AS (
    SELECT client_system_id, arg_min({'row_id': row_id, 'pre_score': pre_score, 'post_score': post_score}, row_id) AS d
    FROM clean_ep
    WHERE pre_instrument = 'PHQ-9' GROUP BY 1
), matched AS (
    SELECT d.client_system_id, d.d.row_id AS row_id, d.d.pre_score AS pre_score, d.d.post_score AS post_score,
        p.initial_score, p.follow_up_score
    FROM discharge d JOIN pairs p ON d.client_system_id = p.client_system_id
), earliest AS (
    SELECT client_system_id, min(CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END) AS earliest
    FROM symptom_forms WHERE instrument = 'PHQ-9' GROUP BY 1
), discordant AS (
    SELECT m.client_system_id, CASE WHEN regexp_full_match(trim(x.pre_completion_date), '\d+') THEN DATE '1899-12-30' + CAST(trim(x.pre_completion_date) AS INTEGER)
             WHEN regexp_full_match(trim(x.pre_completion_date), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(x.pre_completion_date), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(x.pre_completion_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(x.pre_completion_date), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(x.pre_completion_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(x.pre_completion_date) AS DATE) END - e.earliest AS days_late
    FROM matched m JOIN episodes x ON m.row_id = x.row_id
    LEFT JOIN earliest e ON m.client_system_id = e.client_system_id
    WHERE m.pre_score IS NOT NULL AND m.initial_score IS NOT NULL AND m.pre_score <> m.initial_score
)
SELECT count(*) AS n_discordant, count(*) FILTER (WHERE days_late = 0) AS n_baseline_is_earliest,
    CAST(min(days_late) AS INTEGER) AS min_days_late, avg(days_late) AS mean_days_late,
    CAST(max(days_late) AS INTEGER) AS max_days_late
FROM discordant
