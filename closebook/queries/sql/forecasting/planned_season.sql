CASE WHEN fiscal_month BETWEEN 1 AND 12 THEN [0.9, 1, 0.95, 1.15][(fiscal_month + 2) // 3]::DOUBLE END
