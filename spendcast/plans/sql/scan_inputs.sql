SELECT csp, business_unit_id, month, cost FROM chargeback
