-- uses: pairs, contract_sites, site_days
-- Takes the weekend and then the temperature out of the other columns, and substitutes back.
WITH days AS (
    SELECT contract_name, y, avg_temperature AS t, avg_humidite AS h, CAST(weekend AS int) AS w
    FROM (SELECT contract_name, "date", weekend, avg(pickups) AS y FROM pairs GROUP BY ALL)
    JOIN contract_sites USING (contract_name)
    JOIN site_days USING (numer_sta, "date")
    WHERE t IS NOT NULL AND h IS NOT NULL
),
without_weekend AS (
    SELECT *, y - avg(y) OVER alike AS y1, t - avg(t) OVER alike AS t1, h - avg(h) OVER alike AS h1
    FROM days
    WINDOW alike AS (PARTITION BY contract_name, w)
),
without_temperature AS (
    SELECT
        *,
        y1 - t1 * sum(y1 * t1) OVER town / nullif(sum(t1 * t1) OVER town, 0) AS y2,
        h1 - t1 * sum(h1 * t1) OVER town / nullif(sum(t1 * t1) OVER town, 0) AS h2
    FROM without_weekend
    WINDOW town AS (PARTITION BY contract_name)
)
SELECT contract_name, day_count, intercept, temperature_coef, humidity_coef, weekend_coef
FROM (
    SELECT
        contract_name,
        count(*) AS day_count,
        CASE WHEN day_count >= 8 AND min(w) < max(w) AND avg(t1 * t1) > 1e-18 AND avg(h2 * h2) > 1e-18
            THEN sum(y2 * h2) / sum(h2 * h2) END AS humidity_coef,
        (sum(y1 * t1) - humidity_coef * sum(h1 * t1)) / nullif(sum(t1 * t1), 0) AS temperature_coef,
        (covar_pop(y, w) - humidity_coef * covar_pop(h, w) - temperature_coef * covar_pop(t, w))
            / nullif(var_pop(w), 0) AS weekend_coef,
        avg(y) - humidity_coef * avg(h) - temperature_coef * avg(t) - weekend_coef * avg(w) AS intercept
    FROM without_temperature
    GROUP BY contract_name
)
