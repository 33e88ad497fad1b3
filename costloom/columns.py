"""Column names and coded values shared across modules."""

RATE = "negotiated_rates_max"

# Business key of a negotiated rate. It is not unique within a rate file, and any of its columns may be null.
RATE_KEY = (
    "npi",
    "tin_value",
    "billing_code",
    "billing_code_modifier",
    "service_codes",
    "negotiation_arrangement",
    "negotiated_type",
)

VARIATION_COLUMNS = (
    "encounter_type",
    "encounter_code",
    "encounter_name",
    "encounter_variation_code",
    "encounter_variation_name",
)
VARIATION_CODE_COLUMNS = ("encounter_code", "encounter_variation_code")

# The billing entity (entity type), and whether it bills for one side or the whole encounter (aggregation type).
BILLING_SIDE_COLUMNS = ("entity_type_code", "aggregation_type")

# Contract terms under which a cost applies. Service codes are places of service, such as office or hospital.
CONTRACT_TERM_COLUMNS = ("negotiation_arrangement", "negotiated_type", "service_codes")

GROUP_COST_COLUMNS = ("max", "avg", "med", "min")
VARIATION_COST_COLUMNS = ("max", "avg", "w_avg", "med", "min")

ORGANIZATION_NAME = "provider_organization_name"
OTHER_ORGANIZATION_NAME = "provider_other_organization_name"
ADDRESS_1 = "provider_first_line_business_practice_location_address"
ADDRESS_2 = "provider_second_line_business_practice_location_address"
CITY = "provider_business_practice_location_address_city_name"
STATE = "provider_business_practice_location_address_state_name"
POSTAL_CODE = "provider_business_practice_location_address_postal_code"

PROVIDER_DETAIL_COLUMNS = (
    ORGANIZATION_NAME,
    OTHER_ORGANIZATION_NAME,
    "last_name",
    "first_name",
    ADDRESS_1,
    ADDRESS_2,
    CITY,
    STATE,
    POSTAL_CODE,
)
TAXONOMY_COLUMNS = tuple(
    f"healthcare_provider_taxonomy_code_{number}" for number in range(1, 16)
)
SPECIALTY_COLUMNS = ("nucc_list", "nucc_cnt", "specialty_list", "display_list")

# Entity types and aggregation types. GLOBAL is an aggregation type only.
NO_BILLING_SIDE = 0
PROFESSIONAL = 1
FACILITY = 2
GLOBAL = 3
