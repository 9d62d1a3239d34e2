-- with: _forecast
SELECT m.fo_business_unit_id, m.year_month, m.spend AS spend_main, a.spend AS spend_aws
FROM shaped m
JOIN shaped_aws a
  ON a.fo_business_unit_id = m.fo_business_unit_id AND a.year_month = m.year_month
WHERE m.spend <> a.spend
