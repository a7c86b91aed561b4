-- Five-number summary of days from initial to follow-up, per instrument.
WITH pairs AS (
    SELECT 'PHQ-9' AS instrument, days_since_initial FROM (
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
    )
    UNION ALL
    SELECT 'GAD-7' AS instrument, days_since_initial FROM (
WITH forms AS (
    SELECT row_id, client_system_id, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'GAD-7'
), items AS (
    SELECT row_id, client_system_id, date,
        list_transform(range(1, 8), lambda i: CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not at all' THEN 0 WHEN 'several days' THEN 1 WHEN 'more than half the days' THEN 2 WHEN 'nearly every day' THEN 3 END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), scored AS (
    SELECT row_id, client_system_id, date,
        CASE WHEN 7 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2
             THEN CAST(coalesce(list_sum(v), 0) AS DOUBLE) END AS score
    FROM items
), banded AS (
    SELECT *, CASE WHEN score <= 4 THEN 'minimal' WHEN score <= 9 THEN 'mild' WHEN score <= 14 THEN 'moderate'
                   WHEN score IS NOT NULL THEN 'severe' END AS band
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
    )
    UNION ALL
    SELECT 'PSS' AS instrument, days_since_initial FROM (
WITH forms AS (
    SELECT row_id, client_system_id, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'PSS'
), items AS (
    SELECT row_id, client_system_id, date,
        list_transform(range(1, 19), lambda i: CASE WHEN list_contains([1, 2, 5, 6, 7, 8, 17, 18], i) THEN 6 - (CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'undecided' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END) ELSE CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'undecided' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), scored AS (
    SELECT row_id, client_system_id, date,
        CASE WHEN 18 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2
             THEN CAST(coalesce(list_sum(v), 0) AS DOUBLE) END AS score
    FROM items
), paired AS (
    SELECT client_system_id, count(*) AS n_assessments,
        arg_min({'date': date, 'score': score}, (date, row_id)) AS a,
        arg_max({'date': date, 'score': score}, (date, row_id)) AS b
    FROM scored GROUP BY 1 HAVING count(*) >= 2
)
SELECT client_system_id, n_assessments,
    a.date AS initial_date, a.score AS initial_score,
    b.date AS follow_up_date, b.score AS follow_up_score,
    CAST(b.date - a.date AS INTEGER) AS days_since_initial,
    CAST(-sign(b.score - a.score) AS INTEGER) AS positive_outcome,
    b.score - a.score AS score_change,
    'Q' || quarter(a.date) || ' ' || year(a.date) AS initial_quarter,
    'Q' || quarter(b.date) || ' ' || year(b.date) AS follow_up_quarter
FROM paired
    )
    UNION ALL
    SELECT 'BASIS-24' AS instrument, days_since_initial FROM (
WITH forms AS (
    SELECT row_id, client_system_id, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'BASIS-24'
), items AS (
    SELECT row_id, client_system_id, date,
        list_transform(range(1, 25), lambda i: CASE WHEN list_contains([4, 5, 6, 7, 8, 9], i) THEN 4 - (CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END) ELSE CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), weighted AS (
    SELECT row_id, client_system_id, date, v,
        list_transform(range(1, 25), lambda i: [0.069588, 0.106112, 0.070040, 0.025082, 0.027949, 0.029729, 0.026978, 0.024052, 0.056511, 0.094193, 0.048262, 0.058638, 0.038422, 0.016425, 0.022986, 0.024274, 0.030429, 0.064966, 0.058904, 0.052358, 0.017836, 0.013450, 0.010047, 0.012771][i] * v[i]) AS wx,
        list_transform(range(1, 25), lambda i: CASE WHEN v[i] IS NULL THEN [0.069588, 0.106112, 0.070040, 0.025082, 0.027949, 0.029729, 0.026978, 0.024052, 0.056511, 0.094193, 0.048262, 0.058638, 0.038422, 0.016425, 0.022986, 0.024274, 0.030429, 0.064966, 0.058904, 0.052358, 0.017836, 0.013450, 0.010047, 0.012771][i] ELSE 0 END) AS wm
    FROM items
), scored AS (
    SELECT row_id, client_system_id, date,
        CASE WHEN 24 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2
             THEN coalesce(list_sum(wx), 0) / (1 - list_sum(wm)) END AS score
    FROM weighted
), paired AS (
    SELECT client_system_id, count(*) AS n_assessments,
        arg_min({'date': date, 'score': score}, (date, row_id)) AS a,
        arg_max({'date': date, 'score': score}, (date, row_id)) AS b
    FROM scored GROUP BY 1 HAVING count(*) >= 2
)
SELECT client_system_id, n_assessments,
    a.date AS initial_date, a.score AS initial_score,
    b.date AS follow_up_date, b.score AS follow_up_score,
    CAST(b.date - a.date AS INTEGER) AS days_since_initial,
    CAST(-sign(b.score - a.score) AS INTEGER) AS positive_outcome,
    b.score - a.score AS score_change
FROM paired
    )
)
SELECT instrument, count(*) AS n, CAST(min(days_since_initial) AS DOUBLE) AS min,
    quantile_cont(days_since_initial, 0.25) AS q1, quantile_cont(days_since_initial, 0.5) AS median,
    quantile_cont(days_since_initial, 0.75) AS q3, CAST(max(days_since_initial) AS DOUBLE) AS max
FROM pairs GROUP BY 1
