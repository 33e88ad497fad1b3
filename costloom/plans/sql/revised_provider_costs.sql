SELECT * FROM "provider_variation_costs@revised"
