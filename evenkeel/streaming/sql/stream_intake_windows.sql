WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ${utc_instant:captured_at}) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM ${clean_debts})
SELECT window_start, batch, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
       sum(if(is_valid, balance, 0))::DECIMAL(28, 2) AS valid_balance
FROM placed
WHERE window_start IS NOT NULL
GROUP BY ALL
