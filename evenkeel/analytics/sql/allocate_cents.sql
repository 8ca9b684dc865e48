WITH in_cents AS (
    SELECT *, (least(capacity, total_debt) * 100)::HUGEINT AS offered, (total_debt * 100)::HUGEINT AS owed,
           offered * (balance::DECIMAL(28, 2) * 100)::HUGEINT AS weighted
    FROM ${debt_proposal}),
paid AS (
    SELECT *, weighted // owed + (row_number() OVER (same_case ORDER BY weighted % owed DESC, debt_id)
                                  <= offered - sum(weighted // owed) OVER same_case)::INTEGER AS cents
    FROM in_cents
    WINDOW same_case AS (PARTITION BY person_id, ref_month, department))
SELECT debt_id, ref_month, department, person_id,
       (sum(cents)::DECIMAL(28, 0) * 0.01)::DECIMAL(18, 2) AS payable_installment
FROM paid
GROUP BY ALL
