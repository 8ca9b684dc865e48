WITH admitted AS ${admitted_by_capture},
earlier AS (SELECT next_version AS version_no, debt_id, creditor_type, balance AS was
    FROM admitted WHERE next_version IS NOT NULL),
later AS (SELECT version_no, debt_id, creditor_type, balance AS became
    FROM admitted WHERE previous_version IS NOT NULL),
moves AS (
    SELECT version_no, creditor_type, was AS opening, if(was IS NULL, became, 0) AS entered,
           greatest(became - was, 0) AS grown, greatest(was - became, 0) AS reduced,
           if(became IS NULL, was, 0) AS departed, became AS closing
    FROM earlier FULL JOIN later USING (version_no, debt_id, creditor_type))
SELECT version_no, creditor_type, coalesce(sum(COLUMNS(* EXCLUDE (version_no, creditor_type))), 0)::DECIMAL(28, 2)
FROM moves
GROUP BY version_no, creditor_type
