SELECT 'allocated' AS subset, fo_business_unit_id AS bu_id, business_unit_name
FROM business_units WHERE is_unallocated_bu = FALSE
UNION ALL
SELECT 'all_bu' AS subset, fo_business_unit_id AS bu_id, business_unit_name
FROM business_units WHERE is_all_bu = TRUE
