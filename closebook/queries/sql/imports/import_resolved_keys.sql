SELECT row_id,
    if(r.gl_account_id IS NULL,
        (SELECT min(a.gl_account_id) FROM gl_account a WHERE a.account_number = r.account_number),
        (SELECT a.gl_account_id FROM gl_account a WHERE a.gl_account_id = r.gl_account_id)) AS gl_account_id,
    if(r.cost_center_id IS NULL,
        (SELECT min(c.cost_center_id) FROM cost_center c WHERE c.cost_center_code = r.cost_center_code),
        (SELECT c.cost_center_id FROM cost_center c WHERE c.cost_center_id = r.cost_center_id)) AS cost_center_id,
    if(r.fiscal_period_id IS NULL,
        (SELECT min(p.fiscal_period_id) FROM fiscal_period p
            WHERE p.fiscal_year = r.fiscal_year AND p.fiscal_month = r.fiscal_month),
        (SELECT p.fiscal_period_id FROM fiscal_period p WHERE p.fiscal_period_id = r.fiscal_period_id)
    ) AS fiscal_period_id
FROM import_row r
