SELECT DATE '2025-07-01' AS valued_on, 201901 AS first_quarter, false AS paid_basis
