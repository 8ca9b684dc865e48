WITH forms AS ${stage_forms},
unmatched AS (
    SELECT person_id, count(*) AS debts, sum(balance)::DECIMAL(28, 2) AS total_balance
    FROM ${admit_records} ANTI JOIN forms USING (person_id)
    GROUP BY ALL)
SELECT unmatched.*, count(DISTINCT forms.person_id) AS candidates,
       if(count(DISTINCT forms.person_id) = 1, min(forms.person_id), NULL) AS suggested_person_id
FROM unmatched LEFT JOIN (SELECT * FROM forms WHERE is_valid) forms
  ON nullif(ltrim(regexp_replace(unmatched.person_id, '\D', '', 'g'), '0'), '')
     = ltrim(regexp_replace(forms.person_id, '\D', '', 'g'), '0')
GROUP BY unmatched.person_id, debts, total_balance
