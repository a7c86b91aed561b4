-- Grantee characteristics by funding round: count and share of the round in each cell, rows in printed order.
WITH g AS (
    SELECT CASE WHEN regexp_full_match(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(Round |R ?)?\d+') THEN regexp_extract(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(\d+)$', 1) END AS round,
        trim(regexp_replace(grant_track, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS grant_track, trim(regexp_replace(entity_type, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS entity_type,
        CASE WHEN upper(trim(ebp_vs_cdep)) IN ('EBP', 'CDEP') THEN upper(trim(ebp_vs_cdep)) END AS ebp_group,
        coalesce(CASE WHEN regexp_full_match(trim(regexp_replace(g.region, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '\d+(\.0+)?') THEN CAST(CAST(g.region AS DOUBLE) AS INTEGER) END, c.region) AS region
    FROM grantees g
    LEFT JOIN county_regions c ON regexp_replace(trim(regexp_replace(primary_county, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' County$', '') = c.county
), long AS (
    SELECT 'grant_track' AS characteristic, grant_track AS level, round FROM g
    UNION ALL SELECT 'entity_type', entity_type, round FROM g
    UNION ALL SELECT 'ebp_group', ebp_group, round FROM g
    UNION ALL SELECT 'region', CASE WHEN region = 11 THEN 'Statewide' WHEN region BETWEEN 1 AND 10 THEN 'Region ' || region END, round FROM g
), kept AS (
    SELECT * FROM long WHERE level <> '' AND round IN ('1', '2', '3', '4', '5')
), levels AS (
    SELECT characteristic, level, count(*) AS total,
        row_number() OVER (PARTITION BY characteristic ORDER BY
            CASE WHEN characteristic = 'region' THEN coalesce(TRY_CAST(replace(level, 'Region ', '') AS INTEGER), 11) END, count(*) DESC, level) AS position
    FROM kept GROUP BY 1, 2
), counts AS (
    SELECT l.characteristic, l.level, l.position, r.round,
        (SELECT count(*) FROM kept k WHERE k.characteristic = l.characteristic AND k.level = l.level AND r.round IN (k.round, 'all')) AS n
    FROM levels l, (VALUES ('1'), ('2'), ('3'), ('4'), ('5'), ('all')) r(round)
), shares AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY characteristic, round) AS BIGINT) AS total FROM counts
), tenths AS (
    -- Tenths of a percent, halves rounded to even.
    SELECT *, 1000 * n // greatest(total, 1) AS low, 2 * (1000 * n % greatest(total, 1)) AS twice FROM shares
), cells AS (
    SELECT *, low + CASE WHEN twice > total OR (twice = total AND total > 0 AND low % 2 = 1) THEN 1 ELSE 0 END AS share FROM tenths
), printed AS (
    SELECT *, n || ' (' || (share // 10) || '.' || (share % 10) || '%)' AS cell FROM cells
)
SELECT characteristic, position, level,
    max(cell) FILTER (WHERE round = '1') AS round_1,
    max(cell) FILTER (WHERE round = '2') AS round_2,
    max(cell) FILTER (WHERE round = '3') AS round_3,
    max(cell) FILTER (WHERE round = '4') AS round_4,
    max(cell) FILTER (WHERE round = '5') AS round_5,
    max(cell) FILTER (WHERE round = 'all') AS all_rounds
FROM printed GROUP BY 1, 2, 3
