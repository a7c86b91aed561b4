-- Absolute day gaps between intervention start and baseline date, in fixed bands.
WITH ep AS (
    SELECT TRY_CAST(intervention_start AS DATE) AS start_date, CASE WHEN regexp_full_match(trim(pre_completion_date), '\d+') THEN DATE '1899-12-30' + CAST(trim(pre_completion_date) AS INTEGER)
             WHEN regexp_full_match(trim(pre_completion_date), '\d{1,2}/\d{1,2}/\d{2}') THEN try_strptime(trim(pre_completion_date), '%m/%d/%y')::DATE
             WHEN regexp_full_match(trim(pre_completion_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(pre_completion_date), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(trim(pre_completion_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(pre_completion_date) AS DATE) END AS pre_date
    FROM episodes
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), gaps AS (
    SELECT abs(pre_date - start_date) AS gap FROM ep
    WHERE start_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
      AND pre_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
), bands AS (
    SELECT * FROM (VALUES ('0', 0, 0), ('1', 1, 1), ('2-7', 2, 7), ('8-30', 8, 30), ('31-1000', 31, 1000)) AS b(band, lo, hi)
)
SELECT band, (SELECT count(*) FROM gaps WHERE gap BETWEEN lo AND hi) AS n FROM bands
