SELECT DATE '2024-05-15' AS valued_on, 202103 AS first_quarter, true AS paid_basis
