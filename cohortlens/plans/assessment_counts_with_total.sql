-- Forms, scored forms and clients per instrument in the period, with a recomputed total row.
WITH forms AS (
    SELECT row_id, client_system_id, instrument, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms
), kept AS (
    SELECT * FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), valued AS (
    SELECT row_id, client_system_id, instrument, form_version,
        CASE instrument
            WHEN 'PHQ-9' THEN list_transform(range(1, 10), lambda i: CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not at all' THEN 0 WHEN 'several days' THEN 1 WHEN 'more than half the days' THEN 2 WHEN 'nearly every day' THEN 3 END)
            WHEN 'GAD-7' THEN list_transform(range(1, 8), lambda i: CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not at all' THEN 0 WHEN 'several days' THEN 1 WHEN 'more than half the days' THEN 2 WHEN 'nearly every day' THEN 3 END)
            WHEN 'PSS' THEN list_transform(range(1, 19), lambda i: CASE WHEN list_contains([1, 2, 5, 6, 7, 8, 17, 18], i) THEN 6 - (CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'undecided' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END) ELSE CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2 WHEN 'undecided' THEN 3 WHEN 'agree' THEN 4 WHEN 'strongly agree' THEN 5 END END)
            WHEN 'BASIS-24' THEN list_transform(range(1, 25), lambda i: CASE WHEN list_contains([4, 5, 6, 7, 8, 9], i) THEN 4 - (CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END) ELSE CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END END)
            WHEN 'CPSS-5' THEN list_transform(range(1, 21), lambda i: CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END)
            WHEN 'SDQ' THEN list_transform(range(1, 26), lambda i: CASE WHEN list_contains([7, 11, 14, 21, 25], i) THEN 2 - (coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) BETWEEN 0 AND 2 THEN CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) END, CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not true' THEN 0 WHEN 'somewhat true' THEN 1 WHEN 'certainly true' THEN 2 END)) ELSE coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) BETWEEN 0 AND 2 THEN CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) END, CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not true' THEN 0 WHEN 'somewhat true' THEN 1 WHEN 'certainly true' THEN 2 END) END)
            WHEN 'YOQ' THEN list_transform(range(1, 31), lambda i: CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END)
            WHEN 'CATS' THEN list_transform(range(1, 21), lambda i: CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 3 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END)
        END AS v
    FROM kept
), scored AS (
    SELECT row_id, client_system_id, instrument,
        CASE instrument
            WHEN 'PHQ-9' THEN CASE WHEN 9 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2 THEN coalesce(list_sum(v), 0) END
            WHEN 'GAD-7' THEN CASE WHEN 7 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2 THEN coalesce(list_sum(v), 0) END
            WHEN 'PSS' THEN CASE WHEN 18 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2 THEN coalesce(list_sum(v), 0) END
            WHEN 'BASIS-24' THEN CASE WHEN 24 - len(list_filter(v, lambda x: x IS NOT NULL)) < 2
                THEN coalesce(list_sum(list_transform(range(1, 25), lambda i: [0.069588, 0.106112, 0.070040, 0.025082, 0.027949, 0.029729, 0.026978, 0.024052, 0.056511, 0.094193, 0.048262, 0.058638, 0.038422, 0.016425, 0.022986, 0.024274, 0.030429, 0.064966, 0.058904, 0.052358, 0.017836, 0.013450, 0.010047, 0.012771][i] * v[i])), 0)
                     / (1 - list_sum(list_transform(range(1, 25), lambda i: CASE WHEN v[i] IS NULL THEN [0.069588, 0.106112, 0.070040, 0.025082, 0.027949, 0.029729, 0.026978, 0.024052, 0.056511, 0.094193, 0.048262, 0.058638, 0.038422, 0.016425, 0.022986, 0.024274, 0.030429, 0.064966, 0.058904, 0.052358, 0.017836, 0.013450, 0.010047, 0.012771][i] ELSE 0 END))) END
            WHEN 'CPSS-5' THEN coalesce(list_sum(v), 0)
            WHEN 'SDQ' THEN CASE WHEN len(list_filter([2, 3, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 18, 19, 21, 22, 23, 24, 25], lambda i: v[i] IS NULL)) < 3
                THEN coalesce(list_sum(list_transform([2, 3, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 18, 19, 21, 22, 23, 24, 25], lambda i: v[i])), 0) END
            WHEN 'YOQ' THEN CASE WHEN 30 - len(list_filter(v, lambda x: x IS NOT NULL)) < 3 THEN coalesce(list_sum(v), 0) END
            WHEN 'CATS' THEN CASE form_version WHEN 'Caregiver 3-6' THEN coalesce(list_sum(v[1:16]), 0)
                                               WHEN 'Caregiver 7-17' THEN coalesce(list_sum(v), 0)
                                               WHEN 'Self 7-17' THEN coalesce(list_sum(v), 0) END
        END AS score
    FROM valued
)
SELECT instrument, count(*) AS n_forms, count(score) AS n_scored, count(DISTINCT client_system_id) AS n_clients
FROM scored GROUP BY 1
UNION ALL
SELECT 'Total', count(*), count(score), count(DISTINCT client_system_id) FROM scored
