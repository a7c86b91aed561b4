-- YOQ forms scored, paired per client and form version, with reliable change and clinical range.
WITH forms AS (
    SELECT row_id, client_system_id, form_version, answers,
        CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date
    FROM symptom_forms WHERE instrument = 'YOQ'
), items AS (
    SELECT row_id, client_system_id, form_version, date,
        list_transform(range(1, 31), lambda i: CASE WHEN regexp_full_match(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') AND CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) BETWEEN 0 AND 4 THEN CAST(CAST(trim(regexp_replace(answers[i], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END) AS v
    FROM forms WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), scored AS (
    SELECT row_id, client_system_id, form_version, date,
        CASE WHEN 30 - len(list_filter(v, lambda x: x IS NOT NULL)) < 3
             THEN CAST(coalesce(list_sum(v), 0) AS DOUBLE) END AS score
    FROM items
), paired AS (
    SELECT client_system_id, form_version, count(*) AS n_assessments,
        arg_min({'date': date, 'score': score}, (date, row_id)) AS a,
        arg_max({'date': date, 'score': score}, (date, row_id)) AS b
    FROM scored GROUP BY 1, 2 HAVING count(*) >= 2
), changed AS (
    SELECT *, a.score - b.score AS rci,
        CASE form_version WHEN 'Caregiver' THEN 29 WHEN 'Self' THEN 30 END AS cutoff
    FROM paired
)
SELECT client_system_id, form_version, n_assessments,
    a.date AS initial_date, a.score AS initial_score,
    b.date AS follow_up_date, b.score AS follow_up_score,
    rci, rci >= 10 AS reliable_better, rci <= -10 AS reliable_worse,
    rci >= 10 OR rci <= -10 AS meaningful,
    a.score >= cutoff AS initial_clinical, b.score >= cutoff AS follow_up_clinical
FROM changed
