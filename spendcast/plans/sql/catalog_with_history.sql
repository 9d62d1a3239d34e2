-- with: _spend
SELECT u.fo_business_unit_id AS bu_id, u.business_unit_name,
       CASE WHEN u.is_all_bu = TRUE THEN 'TOTAL' ELSE 'BU Level' END AS level,
       coalesce(b.month_count >= 6, FALSE) AS is_long_history
FROM business_units u
LEFT JOIN bounds b ON b.bu_id = u.fo_business_unit_id
WHERE u.is_unallocated_bu = FALSE OR u.is_all_bu = TRUE
