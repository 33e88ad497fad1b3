SELECT * EXCLUDE (received_at, change_kind, rate_key)
FROM usable_updates
SEMI JOIN encounter_structure USING (billing_code)
