SELECT upper(csp) AS csp, count(*) AS cost_rows, min(month) AS first_month, max(month) AS last_month
FROM chargeback
WHERE csp IS NOT NULL AND month <> CAST(strftime(current_date, '%Y%m') AS INTEGER)
GROUP BY upper(csp)
