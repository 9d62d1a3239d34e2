-- with: _clean_lines
SELECT a.line_id AS first_line_id, b.line_id AS second_line_id, a.csp, a.account_id, a.service, a.resource_id, a.cost
FROM clean_lines a JOIN clean_lines b
  ON a.csp = b.csp AND a.account_id = b.account_id AND a.service = b.service AND a.line_type = b.line_type AND a.cost = b.cost
WHERE a.resource_id IS NOT DISTINCT FROM b.resource_id AND a.cost > 0
  AND (a.loaded_at < b.loaded_at OR a.loaded_at = b.loaded_at AND a.line_id < b.line_id)
  AND b.loaded_at <= a.loaded_at + INTERVAL 168 HOUR
