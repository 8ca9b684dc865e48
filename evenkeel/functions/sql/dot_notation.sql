-- Money text without currency sign, spaces or thousands separators.
translate(replace($value, 'R$', ''), if(contains($value, ','), ', .', ', '), '.')
