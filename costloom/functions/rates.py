"""SQL expressions for classifying and validating rates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import expr

from costloom.columns import RATE
from costloom.functions.text import is_in
from costloom.rules import Rules

# An empty modifier denotes the global service, '26' the professional component and 'TC' the technical component.
IS_GLOBAL = "coalesce(array_contains(billing_code_modifier, ''), false)"
IS_TECHNICAL = "coalesce(array_contains(billing_code_modifier, 'TC'), false)"
IS_COMPONENT = (
    f"({IS_TECHNICAL} OR coalesce(array_contains(billing_code_modifier, '26'), false))"
)

IS_DELETE = "(change_kind = 'delete')"

# Derived, fee-schedule and negotiated fee-for-service rates are all dollar prices, so they share the class 'DFN'.
COST_CLASS = """
    CASE WHEN negotiation_arrangement = 'ffs' AND negotiated_type IN ('derived', 'fee schedule', 'negotiated')
    THEN 'DFN' ELSE negotiated_type END
"""

ACCEPTED = "accepted"


def _build_cleaning_checks(rules: Rules) -> dict[str, str]:
    """Return the ordered SQL predicates that a valid rate must satisfy, keyed by rejection reason."""
    return {
        "arrangement": is_in("negotiation_arrangement", rules.arrangements),
        "negotiated_type": is_in("negotiated_type", rules.negotiated_types),
        "code_type": (
            f"billing_code_type IS NOT NULL AND NOT {is_in('billing_code_type', rules.excluded_code_types)}"
        ),
        "no_rate": f"{RATE} IS NOT NULL AND NOT isnan({RATE})",
        "too_low": f"{RATE} > double('{rules.rate_floor}')",
        "too_high": f"{RATE} < double('{rules.rate_ceiling}')",
    }


def is_usable(rules: Rules) -> Column:
    """Return whether a rate passes all cleaning checks, as a conjunction that allows predicate pushdown."""
    return reduce(and_, map(expr, _build_cleaning_checks(rules).values()))


def is_dollar_rate(rules: Rules) -> Column:
    """Return whether a row's arrangement and negotiated type imply a dollar price, regardless of the amount."""
    checks = _build_cleaning_checks(rules)
    return expr(checks["arrangement"]) & expr(checks["negotiated_type"])


def cleaning_outcome(rules: Rules) -> str:
    """Return SQL for the name of the first cleaning check that a rate fails, or ``ACCEPTED`` if all pass."""
    cases = (
        f"WHEN ({check}) IS NOT TRUE THEN '{reason}'"
        for reason, check in _build_cleaning_checks(rules).items()
    )
    return f"CASE {' '.join(cases)} ELSE '{ACCEPTED}' END"
