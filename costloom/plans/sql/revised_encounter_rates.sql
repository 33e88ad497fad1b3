SELECT * FROM "prepare_encounter_rates@revised"
