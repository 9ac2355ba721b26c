-- uses: pairs
SELECT
    contract_name, week_start,
    CAST(row_number() OVER (PARTITION BY contract_name, week_start ORDER BY moves DESC, number) AS int) AS rank,
    number, moves,
    moves / sum(moves) OVER (PARTITION BY contract_name, week_start) AS share
FROM (
    SELECT
        contract_name, number, CAST(date_trunc('week', "date") AS date) AS week_start,
        CAST(sum(abs(change)) AS bigint) AS moves
    FROM pairs
    GROUP BY ALL
)
WHERE moves > 0
QUALIFY rank <= 3
