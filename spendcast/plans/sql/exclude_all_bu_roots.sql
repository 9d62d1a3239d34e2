SELECT root_bu_id, bu_id FROM bu_hierarchy
WHERE root_bu_id NOT IN (SELECT fo_business_unit_id FROM business_units WHERE is_all_bu = TRUE)
