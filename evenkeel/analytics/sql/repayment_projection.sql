WITH months AS (SELECT *, unnest(range(1, 61))::INTEGER AS month_no FROM ${person_month}),
balances AS (
    SELECT *, greatest(total_debt - capacity::DECIMAL(28, 2) * (month_no - 1), 0) AS opening,
           greatest(opening - capacity, 0) AS closing
    FROM months)
SELECT ref_month, department, month_no, sum(opening - closing)::DECIMAL(28, 2) AS collected,
       count(*) FILTER (closing < opening) AS paying_people, sum(closing)::DECIMAL(28, 2) AS remaining_debt,
       count(*) FILTER (closing = 0) AS cleared_people
FROM balances
WHERE department IS NOT NULL
GROUP BY ALL
