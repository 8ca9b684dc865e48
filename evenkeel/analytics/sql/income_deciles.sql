WITH ladder AS (
    SELECT *, 1 + 10 * (row_number() OVER (same_month ORDER BY net_income, person_id, department NULLS FIRST) - 1)
                     // count(*) OVER same_month AS decile
    FROM ${person_month}
    WINDOW same_month AS (PARTITION BY ref_month))
SELECT ref_month, decile::INTEGER AS decile, count(*) AS cases, min(net_income) AS min_income,
       max(net_income) AS max_income, sum(total_debt)::DECIMAL(28, 2) AS total_debt,
       count(*) FILTER (capacity = 0) AS no_capacity, median(burden_pct) AS median_burden_pct
FROM ladder
GROUP BY ALL
