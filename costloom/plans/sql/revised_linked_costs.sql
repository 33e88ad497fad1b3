SELECT * FROM "linked_encounter_costs@revised"
