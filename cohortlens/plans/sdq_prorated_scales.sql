-- SDQ five-item scales prorated from 3 answered items, with internalizing score.
WITH forms AS (
    SELECT row_id, client_system_id, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'SDQ'
), items AS (
    SELECT row_id, client_system_id,
        list_transform(range(1, 26), lambda i: CASE WHEN list_contains([7, 11, 14, 21, 25], i) THEN 2 - (coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) BETWEEN 0 AND 2 THEN CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) END, CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not true' THEN 0 WHEN 'somewhat true' THEN 1 WHEN 'certainly true' THEN 2 END)) ELSE coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) BETWEEN 0 AND 2 THEN CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) END, CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not true' THEN 0 WHEN 'somewhat true' THEN 1 WHEN 'certainly true' THEN 2 END) END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), scales AS (
    SELECT row_id, client_system_id,
        CASE WHEN len(list_filter([3, 8, 13, 16, 24], lambda i: v[i] IS NOT NULL)) >= 3 THEN CAST(round_even(5 * list_avg(list_filter(list_transform([3, 8, 13, 16, 24], lambda i: v[i]), lambda x: x IS NOT NULL)), 0) AS INTEGER) END AS emotional,
        CASE WHEN len(list_filter([5, 7, 12, 18, 22], lambda i: v[i] IS NOT NULL)) >= 3 THEN CAST(round_even(5 * list_avg(list_filter(list_transform([5, 7, 12, 18, 22], lambda i: v[i]), lambda x: x IS NOT NULL)), 0) AS INTEGER) END AS conduct,
        CASE WHEN len(list_filter([2, 10, 15, 21, 25], lambda i: v[i] IS NOT NULL)) >= 3 THEN CAST(round_even(5 * list_avg(list_filter(list_transform([2, 10, 15, 21, 25], lambda i: v[i]), lambda x: x IS NOT NULL)), 0) AS INTEGER) END AS hyperactivity,
        CASE WHEN len(list_filter([6, 11, 14, 19, 23], lambda i: v[i] IS NOT NULL)) >= 3 THEN CAST(round_even(5 * list_avg(list_filter(list_transform([6, 11, 14, 19, 23], lambda i: v[i]), lambda x: x IS NOT NULL)), 0) AS INTEGER) END AS peer,
        CASE WHEN len(list_filter([1, 4, 9, 17, 20], lambda i: v[i] IS NOT NULL)) >= 3 THEN CAST(round_even(5 * list_avg(list_filter(list_transform([1, 4, 9, 17, 20], lambda i: v[i]), lambda x: x IS NOT NULL)), 0) AS INTEGER) END AS prosocial
    FROM items
)
SELECT *, emotional + peer AS internalizing FROM scales
