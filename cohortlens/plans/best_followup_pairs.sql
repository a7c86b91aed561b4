-- Each client's initial NOMS form with the best follow-up form more than 3 days later.
WITH parsed AS (
    SELECT row_id, client_system_id, collection, CASE WHEN regexp_full_match(trim(date_completed), '\d+') THEN DATE '1899-12-30' + CAST(trim(date_completed) AS INTEGER)
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(date_completed), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(date_completed), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(date_completed), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date_completed) AS DATE) END AS date,
        CASE WHEN regexp_full_match(trim(q1_overall_health_score), '\d+(\.0+)?') AND CAST(trim(q1_overall_health_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(q1_overall_health_score) AS DOUBLE) AS INTEGER) END AS q1_overall_health_score,
        CASE WHEN regexp_full_match(trim(x2a_score), '\d+(\.0+)?') AND CAST(trim(x2a_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2a_score) AS DOUBLE) AS INTEGER) END AS x2a_score,
        CASE WHEN regexp_full_match(trim(x2b_score), '\d+(\.0+)?') AND CAST(trim(x2b_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2b_score) AS DOUBLE) AS INTEGER) END AS x2b_score,
        CASE WHEN regexp_full_match(trim(x2c_score), '\d+(\.0+)?') AND CAST(trim(x2c_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2c_score) AS DOUBLE) AS INTEGER) END AS x2c_score,
        CASE WHEN regexp_full_match(trim(x2d_score), '\d+(\.0+)?') AND CAST(trim(x2d_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2d_score) AS DOUBLE) AS INTEGER) END AS x2d_score,
        CASE WHEN regexp_full_match(trim(x2e_score), '\d+(\.0+)?') AND CAST(trim(x2e_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2e_score) AS DOUBLE) AS INTEGER) END AS x2e_score,
        CASE WHEN regexp_full_match(trim(x2f_score), '\d+(\.0+)?') AND CAST(trim(x2f_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2f_score) AS DOUBLE) AS INTEGER) END AS x2f_score,
        CASE WHEN regexp_full_match(trim(x2g_score), '\d+(\.0+)?') AND CAST(trim(x2g_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x2g_score) AS DOUBLE) AS INTEGER) END AS x2g_score,
        CASE WHEN regexp_full_match(trim(x3a_score), '\d+(\.0+)?') AND CAST(trim(x3a_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3a_score) AS DOUBLE) AS INTEGER) END AS x3a_score,
        CASE WHEN regexp_full_match(trim(x3b_score), '\d+(\.0+)?') AND CAST(trim(x3b_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3b_score) AS DOUBLE) AS INTEGER) END AS x3b_score,
        CASE WHEN regexp_full_match(trim(x3c_score), '\d+(\.0+)?') AND CAST(trim(x3c_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3c_score) AS DOUBLE) AS INTEGER) END AS x3c_score,
        CASE WHEN regexp_full_match(trim(x3d_score), '\d+(\.0+)?') AND CAST(trim(x3d_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3d_score) AS DOUBLE) AS INTEGER) END AS x3d_score,
        CASE WHEN regexp_full_match(trim(x3e_score), '\d+(\.0+)?') AND CAST(trim(x3e_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3e_score) AS DOUBLE) AS INTEGER) END AS x3e_score,
        CASE WHEN regexp_full_match(trim(x3f_score), '\d+(\.0+)?') AND CAST(trim(x3f_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3f_score) AS DOUBLE) AS INTEGER) END AS x3f_score,
        CASE WHEN regexp_full_match(trim(x3g_score), '\d+(\.0+)?') AND CAST(trim(x3g_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x3g_score) AS DOUBLE) AS INTEGER) END AS x3g_score,
        CASE WHEN regexp_full_match(trim(x4a_score), '\d+(\.0+)?') AND CAST(trim(x4a_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4a_score) AS DOUBLE) AS INTEGER) END AS x4a_score,
        CASE WHEN regexp_full_match(trim(x4b_score), '\d+(\.0+)?') AND CAST(trim(x4b_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4b_score) AS DOUBLE) AS INTEGER) END AS x4b_score,
        CASE WHEN regexp_full_match(trim(x4c_score), '\d+(\.0+)?') AND CAST(trim(x4c_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4c_score) AS DOUBLE) AS INTEGER) END AS x4c_score,
        CASE WHEN regexp_full_match(trim(x4d_score), '\d+(\.0+)?') AND CAST(trim(x4d_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4d_score) AS DOUBLE) AS INTEGER) END AS x4d_score,
        CASE WHEN regexp_full_match(trim(x4e_score), '\d+(\.0+)?') AND CAST(trim(x4e_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4e_score) AS DOUBLE) AS INTEGER) END AS x4e_score,
        CASE WHEN regexp_full_match(trim(x4f_score), '\d+(\.0+)?') AND CAST(trim(x4f_score) AS DOUBLE) BETWEEN 1 AND 5 THEN CAST(CAST(trim(x4f_score) AS DOUBLE) AS INTEGER) END AS x4f_score
    FROM noms_forms
), kept AS (
    SELECT *, list_sum([q1_overall_health_score, x2a_score, x2b_score, x2c_score, x2d_score, x2e_score, x2f_score, x2g_score, x3a_score, x3b_score, x3c_score, x3d_score, x3e_score, x3f_score, x3g_score, x4a_score, x4b_score, x4c_score, x4d_score, x4e_score, x4f_score]) AS total,
        len(list_filter([q1_overall_health_score, x2a_score, x2b_score, x2c_score, x2d_score, x2e_score, x2f_score, x2g_score, x3a_score, x3b_score, x3c_score, x3d_score, x3e_score, x3f_score, x3g_score, x4a_score, x4b_score, x4c_score, x4d_score, x4e_score, x4f_score], lambda x: x IS NOT NULL)) AS answered
    FROM parsed WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), initial AS (
    SELECT client_system_id, arg_min({'row_id': row_id, 'date': date, 'total': total}, (date, row_id)) AS i,
        count(*) AS n_forms
    FROM kept GROUP BY 1
), best AS (
    SELECT k.client_system_id, any_value(i.i) AS i,
        arg_max({'row_id': k.row_id, 'total': k.total, 'answered': k.answered, 'date': k.date},
                (k.total IS NOT NULL, k.answered, k.date, k.row_id)) AS f
    FROM kept k JOIN initial i ON k.client_system_id = i.client_system_id
    WHERE k.date > i.i.date + 3
    GROUP BY 1
)
SELECT client_system_id, i.row_id AS initial_row_id, CAST(i.total AS BIGINT) AS initial_total,
    f.row_id AS follow_up_row_id, CAST(f.total AS BIGINT) AS follow_up_total,
    CAST(f.answered AS INTEGER) AS follow_up_answered, CAST(f.date - i.date AS INTEGER) AS days_since_initial
FROM best
