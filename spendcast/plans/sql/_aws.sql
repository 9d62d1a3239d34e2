-- The provider set of single-provider queries: AWS, over every cost line.
WITH RECURSIVE providers AS (SELECT 'AWS' AS p),
source_lines AS (SELECT * FROM chargeback)