-- uses: polls
SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    NOT EXISTS (
        SELECT 1 FROM polls
        WHERE polls.contract_name = gaps.contract_name
            AND polls."timestamp" > gap_start + INTERVAL 5 MINUTE
            AND polls."timestamp" < gap_end - INTERVAL 5 MINUTE
    ) AS contract_silent
FROM (
    SELECT
        contract_name, number,
        lag("timestamp") OVER (PARTITION BY contract_name, number ORDER BY "timestamp") AS gap_start,
        "timestamp" AS gap_end
    FROM polls
    QUALIFY gap_end > gap_start + INTERVAL 90 MINUTE
) AS gaps
