SELECT * FROM chargeback WHERE upper(csp) = 'AWS'
