-- Trimmed, in capitals and without Portuguese accents.
translate(upper(trim($value, ' ')), 'ÁÀÃÂÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC')
