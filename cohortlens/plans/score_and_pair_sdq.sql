-- SDQ total and externalizing scales with version bands, paired per client and version.
WITH forms AS (
    SELECT row_id, client_system_id, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'SDQ'
), items AS (
    SELECT row_id, client_system_id, form_version, date,
        list_transform(range(1, 26), lambda i: CASE WHEN list_contains([7, 11, 14, 21, 25], i) THEN 2 - (coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) BETWEEN 0 AND 2 THEN CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) END, CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not true' THEN 0 WHEN 'somewhat true' THEN 1 WHEN 'certainly true' THEN 2 END)) ELSE coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) BETWEEN 0 AND 2 THEN CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS INTEGER) END, CASE lower(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) WHEN 'not true' THEN 0 WHEN 'somewhat true' THEN 1 WHEN 'certainly true' THEN 2 END) END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), scored AS (
    SELECT row_id, client_system_id, form_version, date,
        CASE WHEN len(list_filter([2, 3, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 18, 19, 21, 22, 23, 24, 25], lambda i: v[i] IS NULL)) < 3
             THEN CAST(coalesce(list_sum(list_transform([2, 3, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 18, 19, 21, 22, 23, 24, 25], lambda i: v[i])), 0) AS DOUBLE) END AS total,
        CASE WHEN len(list_filter([2, 5, 7, 10, 12, 15, 18, 21, 22, 25], lambda i: v[i] IS NULL)) < 3
             THEN CAST(coalesce(list_sum(list_transform([2, 5, 7, 10, 12, 15, 18, 21, 22, 25], lambda i: v[i])), 0) AS DOUBLE) END AS ext
    FROM items
), paired AS (
    SELECT client_system_id, form_version, count(*) AS n_assessments,
        arg_min({'date': date, 'total': total, 'ext': ext}, (date, row_id)) AS a,
        arg_max({'date': date, 'total': total, 'ext': ext}, (date, row_id)) AS b
    FROM scored GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT client_system_id, form_version, n_assessments,
    a.date AS initial_date, a.total AS initial_total, CASE form_version WHEN 'Parent 2-4' THEN CASE WHEN a.total <= 12 THEN 'close to average' WHEN a.total <= 15 THEN 'slightly raised' WHEN a.total <= 18 THEN 'high' WHEN a.total <= 40 THEN 'very high' END WHEN 'Parent 4-10' THEN CASE WHEN a.total <= 13 THEN 'close to average' WHEN a.total <= 16 THEN 'slightly raised' WHEN a.total <= 19 THEN 'high' WHEN a.total <= 40 THEN 'very high' END WHEN 'Parent 11-17' THEN CASE WHEN a.total <= 13 THEN 'close to average' WHEN a.total <= 16 THEN 'slightly raised' WHEN a.total <= 19 THEN 'high' WHEN a.total <= 40 THEN 'very high' END WHEN 'Self 11-17' THEN CASE WHEN a.total <= 14 THEN 'close to average' WHEN a.total <= 17 THEN 'slightly raised' WHEN a.total <= 19 THEN 'high' WHEN a.total <= 40 THEN 'very high' END END AS initial_total_band, a.ext AS initial_ext,
    b.date AS follow_up_date, b.total AS follow_up_total, CASE form_version WHEN 'Parent 2-4' THEN CASE WHEN b.total <= 12 THEN 'close to average' WHEN b.total <= 15 THEN 'slightly raised' WHEN b.total <= 18 THEN 'high' WHEN b.total <= 40 THEN 'very high' END WHEN 'Parent 4-10' THEN CASE WHEN b.total <= 13 THEN 'close to average' WHEN b.total <= 16 THEN 'slightly raised' WHEN b.total <= 19 THEN 'high' WHEN b.total <= 40 THEN 'very high' END WHEN 'Parent 11-17' THEN CASE WHEN b.total <= 13 THEN 'close to average' WHEN b.total <= 16 THEN 'slightly raised' WHEN b.total <= 19 THEN 'high' WHEN b.total <= 40 THEN 'very high' END WHEN 'Self 11-17' THEN CASE WHEN b.total <= 14 THEN 'close to average' WHEN b.total <= 17 THEN 'slightly raised' WHEN b.total <= 19 THEN 'high' WHEN b.total <= 40 THEN 'very high' END END AS follow_up_total_band, b.ext AS follow_up_ext,
    CAST(-sign(b.total - a.total) AS INTEGER) AS total_outcome,
    CAST(-sign(b.ext - a.ext) AS INTEGER) AS ext_outcome
FROM paired
