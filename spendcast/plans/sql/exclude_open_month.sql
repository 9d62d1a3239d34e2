SELECT * FROM chargeback WHERE month <> CAST(strftime(current_date, '%Y%m') AS INTEGER)
