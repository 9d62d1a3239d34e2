SELECT line_id, csp, business_unit_id,
       make_date(CAST(month // 100 AS INTEGER), CAST(month % 100 AS INTEGER), 1) AS month,
       CAST(cost AS DOUBLE) AS cost
FROM chargeback
