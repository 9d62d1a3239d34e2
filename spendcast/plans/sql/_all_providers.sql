-- The provider set of multi-provider queries, over every cost line.
WITH RECURSIVE providers AS (SELECT unnest(['AWS', 'AZURE', 'GCP', 'OCI']) AS p),
source_lines AS (SELECT * FROM chargeback)