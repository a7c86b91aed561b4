-- Per round: logistic model of high risk on corrective action from the 2x2 table, or why it cannot be fitted.
WITH r AS (
    SELECT
        CASE WHEN regexp_full_match(trim(round), '(Round |R ?)?\d+') THEN regexp_extract(trim(round), '(\d+)$', 1) END AS round,
        CASE WHEN regexp_full_match(trim(risk_assessment_rating), '\d+(\.0+)?')
              AND CAST(trim(risk_assessment_rating) AS DOUBLE) BETWEEN 1 AND 3
             THEN CAST(CAST(trim(risk_assessment_rating) AS DOUBLE) AS INTEGER) = 3 END AS y,
        CASE WHEN lower(trim(corrective_action_needed)) IN ('y', 'yes', 'true', '1') THEN 1
             WHEN lower(trim(corrective_action_needed)) IN ('n', 'no', 'false', '0') THEN 0 END AS x
    FROM auditor_reviews
), cells AS (
    SELECT round, count(*) FILTER (WHERE y IS NOT NULL AND x IS NOT NULL) AS n,
        count(*) FILTER (WHERE y AND x = 1) AS a, count(*) FILTER (WHERE NOT y AND x = 1) AS b,
        count(*) FILTER (WHERE y AND x = 0) AS c, count(*) FILTER (WHERE NOT y AND x = 0) AS d
    FROM r GROUP BY 1
), classified AS (
    SELECT *, CASE WHEN n = 0 THEN 'no_rows'
                   WHEN a + c = 0 OR b + d = 0 THEN 'one_outcome_level'
                   WHEN a + b = 0 OR c + d = 0 THEN 'one_predictor_level'
                   WHEN a = 0 OR b = 0 OR c = 0 OR d = 0 THEN 'separation'
                   ELSE 'ok' END AS status
    FROM cells
)
SELECT round, n, status,
    CASE WHEN status = 'ok' THEN ln((a * d)::DOUBLE / (b * c)) END AS estimate,
    CASE WHEN status = 'ok' THEN sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d) END AS se
FROM classified
