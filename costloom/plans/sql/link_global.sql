SELECT DISTINCT * EXCLUDE (billed) FROM own_side_costs WHERE billed = 'global'
