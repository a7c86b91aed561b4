-- PHQ-9 pairs counted by initial and follow-up band, every combination present.
WITH pairs AS (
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
), bands AS (
    SELECT * FROM (VALUES ('minimal'), ('mild'), ('moderate'), ('moderately severe'), ('severe'), (NULL)) AS b(band)
)
SELECT a.band AS initial_band, b.band AS follow_up_band,
    (SELECT count(*) FROM pairs p WHERE p.initial_band IS NOT DISTINCT FROM a.band
                                   AND p.follow_up_band IS NOT DISTINCT FROM b.band) AS n
FROM bands a, bands b
