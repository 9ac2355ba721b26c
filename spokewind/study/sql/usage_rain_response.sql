-- uses: pairs, last_reports, contract_sites
WITH rated AS (
    SELECT
        p.contract_name, p.pickups, r."timestamp" AS period_end,
        CASE WHEN r.rr3 <= 0 THEN 'dry' WHEN r.rr3 <= 1 THEN 'light'
            WHEN r.rr3 <= 5 THEN 'moderate' ELSE 'heavy' END AS rain,
        avg(p.pickups) FILTER (r.rr3 <= 0) OVER (
            PARTITION BY p.contract_name, hour(r."timestamp"),
                isodow(r."timestamp" - INTERVAL 3 HOUR) > 5
        ) AS dry_use
    FROM pairs p
    JOIN contract_sites USING (contract_name)
    JOIN last_reports r
        ON r.numer_sta = contract_sites.numer_sta
        AND r."timestamp" = time_bucket(INTERVAL 3 HOUR, p."timestamp" - INTERVAL 1 MICROSECOND)
            + INTERVAL 3 HOUR
    WHERE r.rr3 IS NOT NULL
)
SELECT
    contract_name, rain,
    count(DISTINCT period_end) AS period_count,
    CAST(sum(pickups) AS bigint) AS pickups,
    sum(dry_use) AS dry_pickups,
    sum(pickups) / nullif(sum(dry_use), 0) AS relative_use
FROM rated
WHERE dry_use IS NOT NULL
GROUP BY contract_name, rain
