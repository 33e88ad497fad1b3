SELECT * FROM generic_variation_costs WHERE abs(avg - w_avg) > 0.000001
