SELECT * FROM ${settlement_summary} WHERE ref_month = DATE '2026-08-01' ORDER BY ALL
