-- with: _spend
SELECT csp, bu_id, business_unit_name, service,
       make_date(CAST(ym // 100 AS INTEGER), CAST(ym % 100 AS INTEGER), 1) AS month,
       CAST(sum(spent) AS DOUBLE) AS monthly_spent
FROM owned GROUP BY csp, bu_id, business_unit_name, service, as_total, ym
