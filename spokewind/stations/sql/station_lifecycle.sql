-- uses: polls
SELECT
    *,
    first_date > min(first_date) OVER (PARTITION BY contract_name) + 3 AS is_new,
    last_date < max(last_date) OVER (PARTITION BY contract_name) - 3 AS is_retired
FROM (
    SELECT contract_name, number, min("date") AS first_date, max("date") AS last_date
    FROM polls
    GROUP BY ALL
)
