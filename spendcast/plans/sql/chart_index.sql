-- with: _stored
SELECT fo_business_unit_id, chart_no, chart_total, name, title FROM chart_index
