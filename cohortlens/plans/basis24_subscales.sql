-- BASIS-24 forms in the period: six subscales as means of answered items, and the weighted total.
WITH forms AS (
    SELECT row_id, client_system_id, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'BASIS-24'
), items AS (
    SELECT row_id, client_system_id, form_version, date,
        list_transform(range(1, 25), lambda i: CASE WHEN list_contains([4, 5, 6, 7, 8, 9], i) THEN 4 - (CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END) ELSE CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
)
SELECT row_id, client_system_id, form_version, date,
        list_avg(list_filter(list_transform([1, 2, 3, 9, 10, 12], lambda i: v[i]), lambda x: x IS NOT NULL)) AS depression_functioning,
        list_avg(list_filter(list_transform([4, 5, 6, 7, 8], lambda i: v[i]), lambda x: x IS NOT NULL)) AS relationships,
        list_avg(list_filter(list_transform([11, 20], lambda i: v[i]), lambda x: x IS NOT NULL)) AS self_harm,
        list_avg(list_filter(list_transform([13, 18, 19], lambda i: v[i]), lambda x: x IS NOT NULL)) AS emotional_lability,
        list_avg(list_filter(list_transform([14, 15, 16, 17], lambda i: v[i]), lambda x: x IS NOT NULL)) AS psychosis,
        list_avg(list_filter(list_transform([21, 22, 23, 24], lambda i: v[i]), lambda x: x IS NOT NULL)) AS substance_abuse,
    CASE WHEN 24 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2
         THEN coalesce(list_sum(list_transform(range(1, 25), lambda i: [0.069588, 0.106112, 0.070040, 0.025082, 0.027949, 0.029729, 0.026978, 0.024052, 0.056511, 0.094193, 0.048262, 0.058638, 0.038422, 0.016425, 0.022986, 0.024274, 0.030429, 0.064966, 0.058904, 0.052358, 0.017836, 0.013450, 0.010047, 0.012771][i] * v[i])), 0)
              / (1 - list_sum(list_transform(range(1, 25), lambda i: CASE WHEN v[i] IS NULL THEN [0.069588, 0.106112, 0.070040, 0.025082, 0.027949, 0.029729, 0.026978, 0.024052, 0.056511, 0.094193, 0.048262, 0.058638, 0.038422, 0.016425, 0.022986, 0.024274, 0.030429, 0.064966, 0.058904, 0.052358, 0.017836, 0.013450, 0.010047, 0.012771][i] ELSE 0 END))) END AS total
FROM items
