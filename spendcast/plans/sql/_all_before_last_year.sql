-- Every listed provider over the cost lines billed before the same month a year before the open month.
WITH RECURSIVE providers AS (SELECT unnest(['AWS', 'AZURE', 'GCP', 'OCI']) AS p),
source_lines AS (
  SELECT * FROM chargeback
  WHERE month < CAST(strftime(current_date - INTERVAL 1 YEAR, '%Y%m') AS INTEGER)
)