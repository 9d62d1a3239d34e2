-- One row per usable billing line, with one spelling per provider.
WITH clean_lines AS (
    SELECT DISTINCT line_id, upper(trim(csp, ' ')) AS csp, account_id, service, line_type, resource_id, business_unit_id, month, cost, loaded_at
    FROM chargeback
    WHERE upper(trim(csp, ' ')) IN ('AWS', 'AZURE', 'GCP', 'OCI')
      AND month BETWEEN 100001 AND 999912 AND month % 100 BETWEEN 1 AND 12 AND cost IS NOT NULL
)
