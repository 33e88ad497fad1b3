SELECT * FROM "generic_cost_listing@revised"
