SELECT coalesce(reason, 'valid') AS outcome, ref_month, department, count(*) AS forms,
       coalesce(sum(net_income), 0)::DECIMAL(28, 2) AS total_income
FROM ${judged_forms}
GROUP BY ALL
