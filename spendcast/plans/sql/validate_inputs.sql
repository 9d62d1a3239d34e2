-- with: _spend
SELECT 'AWS' AS csp,
       (SELECT count(*) FROM lines) AS provider_rows,
       (SELECT count(*) FROM monthly) AS monthly_rows,
       (SELECT count(*) FROM business_units
         WHERE is_unallocated_bu = FALSE OR is_all_bu = TRUE) AS catalog_rows,
       (SELECT count(*) FROM (SELECT fo_business_unit_id FROM business_units
                              GROUP BY fo_business_unit_id HAVING count(*) > 1)) AS duplicate_unit_ids,
       (SELECT count(*) FROM business_units
         WHERE is_all_bu = TRUE AND fo_business_unit_id IS NULL) AS null_all_bu_ids,
       (SELECT count(*) FROM lines WHERE cost IS NULL) AS null_cost_rows,
       (SELECT count(*) FROM monthly) > 0
         AND (SELECT count(*) FROM business_units
               WHERE is_unallocated_bu = FALSE OR is_all_bu = TRUE) > 0 AS ok
