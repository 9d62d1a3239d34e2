SELECT f.fo_business_unit_id, u.business_unit_name, f.year_month, f.spend, f.forecast_flag
FROM published_forecast f
LEFT JOIN business_units u ON u.fo_business_unit_id = f.fo_business_unit_id
WHERE upper(f.csp) = 'AWS'
