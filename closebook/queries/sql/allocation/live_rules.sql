FROM allocation_rule
WHERE is_active AND effective_from_date <= DATE '2026-06-30' AND coalesce(effective_to_date >= DATE '2026-06-30', true)
