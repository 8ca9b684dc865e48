SELECT *, count(*) OVER (PARTITION BY target_id) AS corrections
FROM (SELECT DISTINCT trim(debt_id, ' ') AS target_id, * FROM debt_corrections)
WHERE change_kind IN ('replace', 'withdraw') AND target_id <> ''
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY sent_at DESC, correction_id DESC) = 1
