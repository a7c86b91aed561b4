-- Sample of 100 grants allocated over round and region strata.
WITH universe AS (
    SELECT grant_id, grant_track, entity_type,
        CASE WHEN upper(trim(ebp_vs_cdep)) IN ('EBP', 'CDEP') THEN upper(trim(ebp_vs_cdep)) END AS ebp_group,
        coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(Round |R ?)?\d+') THEN 'Round ' || regexp_extract(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(\d+)$', 1) END, 'Missing/Unknown')
        || ' | ' ||
        coalesce(CAST(CASE WHEN regexp_full_match(trim(regexp_replace(region, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') THEN CAST(CAST(trim(regexp_replace(region, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS DOUBLE) AS INTEGER) END AS VARCHAR), 'Missing/Unknown') AS stratum
    FROM grantees WHERE ebp_type <> '999'
), strata AS (
    SELECT s.stratum, s.n, least(coalesce(d.k, greatest(6, round_even(0.2 * s.n, 0))), s.n) AS raw_k
    FROM (SELECT stratum, count(*) AS n FROM universe GROUP BY 1) s LEFT JOIN sample_density d ON s.n = d.n
), scaled AS (
    SELECT *, raw_k * 100.0 / sum(raw_k) OVER () AS exact FROM strata
), k0 AS (
    SELECT *, least(greatest(round_even(exact, 0), 1), n) AS k0 FROM scaled
), gapped AS (
    SELECT *, 100 - sum(k0) OVER () AS gap,
        row_number() OVER (ORDER BY exact - k0 DESC, stratum) AS up_rank,
        row_number() OVER (ORDER BY exact - k0 ASC, stratum) AS down_rank
    FROM k0
), plan AS (
    SELECT stratum, n, raw_k,
        least(greatest(k0 + CASE WHEN gap > 0 AND up_rank <= gap THEN 1
                                 WHEN gap < 0 AND down_rank <= -gap THEN -1 ELSE 0 END, 1), n) AS k
    FROM gapped
), sample AS (
    SELECT grant_id, stratum, position FROM (
        SELECT u.grant_id, u.stratum, p.k,
            row_number() OVER (PARTITION BY u.stratum ORDER BY md5('289:' || u.grant_id), u.grant_id) AS position
        FROM universe u JOIN plan p USING (stratum)
    ) WHERE position <= k
)
SELECT stratum, n, CAST(raw_k AS INTEGER) AS raw_k, CAST(k AS INTEGER) AS k, sum(k) OVER () <> 100 AS warn FROM plan
