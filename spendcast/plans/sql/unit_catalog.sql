SELECT fo_business_unit_id AS bu_id, business_unit_name,
       CASE WHEN is_all_bu = TRUE THEN 'TOTAL' ELSE 'BU Level' END AS level
FROM business_units
WHERE is_unallocated_bu = FALSE OR is_all_bu = TRUE
