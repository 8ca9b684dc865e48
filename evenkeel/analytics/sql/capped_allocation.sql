-- A row is capped if the case can afford the rate at which that row reaches its cap.
WITH caps AS (SELECT *, least(installment, balance) AS cap, cap::DOUBLE / balance::DOUBLE AS fills_at
    FROM ${debt_proposal}),
marked AS (
    SELECT *, sum(cap) OVER so_far + fills_at * (total_debt - sum(balance) OVER so_far) <= capacity AS is_capped
    FROM caps
    WINDOW so_far AS (PARTITION BY person_id, ref_month, department ORDER BY fills_at))
SELECT debt_id, person_id, ref_month, department, cap,
       if(is_capped, cap::DOUBLE,
          balance::DOUBLE * (capacity - sum(if(is_capped, cap, 0)) OVER same_case)::DOUBLE
              / (sum(if(is_capped, 0, balance)) OVER same_case)::DOUBLE) AS capped_installment
FROM marked
WINDOW same_case AS (PARTITION BY person_id, ref_month, department)
