-- with: _forecast
SELECT s.fo_business_unit_id, u.business_unit_name, s.year_month, s.spend, r.method
FROM shaped s
JOIN routes r ON r.bu_id = s.fo_business_unit_id
LEFT JOIN business_units u ON u.fo_business_unit_id = s.fo_business_unit_id
WHERE s.forecast_flag AND s.spend < 0
