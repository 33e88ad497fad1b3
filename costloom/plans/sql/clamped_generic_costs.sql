SELECT * FROM "bounded_generic_costs@revised"
