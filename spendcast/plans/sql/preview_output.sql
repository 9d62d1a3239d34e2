-- with: _forecast
SELECT csp, fo_business_unit_id, year_month, spend, forecast_flag,
       (SELECT count(*) FROM shaped) AS total_rows
FROM shaped ORDER BY fo_business_unit_id, year_month LIMIT 5
