-- Auditor review flags and ratings standardised, with a risk pathway per grant.
WITH r AS (
    SELECT grant_id, audit_staff,
        CASE WHEN lower(trim(data_submitted_on_time)) IN ('y', 'yes', 'true', '1') THEN 1
             WHEN lower(trim(data_submitted_on_time)) IN ('n', 'no', 'false', '0') THEN 0 END AS data_submitted,
        CASE WHEN lower(trim(site_visit_completed)) IN ('y', 'yes', 'true', '1') THEN 1
             WHEN lower(trim(site_visit_completed)) IN ('n', 'no', 'false', '0') THEN 0 END AS site_visit,
        CASE WHEN lower(trim(corrective_action_needed)) IN ('y', 'yes', 'true', '1') THEN 1
             WHEN lower(trim(corrective_action_needed)) IN ('n', 'no', 'false', '0') THEN 0 END AS corrective_action,
        CASE WHEN lower(trim(demo_data_quality)) IN ('low', 'medium', 'high')
             THEN upper(left(lower(trim(demo_data_quality)), 1)) || substr(lower(trim(demo_data_quality)), 2) END AS demo_quality,
        CASE WHEN lower(trim(clinical_data_quality)) IN ('low', 'medium', 'high')
             THEN upper(left(lower(trim(clinical_data_quality)), 1)) || substr(lower(trim(clinical_data_quality)), 2) END AS clinical_quality,
        CASE WHEN regexp_full_match(trim(risk_assessment_rating), '\d+(\.0+)?')
              AND CAST(trim(risk_assessment_rating) AS DOUBLE) BETWEEN 1 AND 3
             THEN CAST(CAST(trim(risk_assessment_rating) AS DOUBLE) AS INTEGER) END AS risk
    FROM auditor_reviews
)
SELECT *,
    CASE WHEN corrective_action = 1 THEN 'corrective'
         WHEN risk = 3 THEN 'high_risk'
         WHEN demo_quality = 'Low' OR clinical_quality = 'Low' THEN 'data_quality'
         ELSE 'routine' END AS pathway
FROM r
