SELECT *, balance::DOUBLE * least(capacity::DOUBLE / total_debt::DOUBLE, 1) AS allocated_installment
FROM ${attach_indicators}
