WITH floors AS (SELECT *, unnest(range(0, 3001, 300))::DECIMAL(18, 2) AS floor_amount FROM ${person_month}),
judged AS (SELECT *, greatest(least(net_income - basic_expense, net_income - floor_amount), 0) AS payable FROM floors)
SELECT floor_amount, ref_month, department, count(*) AS people,
       count(*) FILTER (basic_expense < floor_amount) AS raised_to_floor, count(*) FILTER (payable = 0) AS no_capacity,
       count(*) FILTER (payable >= total_debt) AS fully_covered,
       sum(least(payable, total_debt))::DECIMAL(28, 2) AS proposed_installment
FROM judged
WHERE department IS NOT NULL
GROUP BY ALL
