"""SQL expressions for providers and their billing identifiers."""

from costloom.columns import TAXONOMY_COLUMNS

# Entity type cast to an integer. Registry values that are not all digits become null instead of raising an error.
ENTITY_TYPE = r"CASE WHEN entity_type_code RLIKE r'^ *[0-9]+ *\z' THEN try_cast(entity_type_code AS INT) END"

# Distinct taxonomy codes of a registry row. Unused columns collapse into a single null element.
TAXONOMY_CODES = f"array_distinct(array({', '.join(TAXONOMY_COLUMNS)}))"

# Normalize the TIN, since payers report the same one both with and without a hyphen.
ORGANIZATION = "nullif(translate(tin_value, '- ', ''), '')"
