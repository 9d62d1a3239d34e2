-- with: _stored
SELECT fo_business_unit_id, month, spend,
       CASE WHEN spend IS NULL THEN NULL ELSE '$' || format('{:,.0f}', spend) END AS spend_label,
       strftime(month, '%b %Y') AS month_label
FROM stored
