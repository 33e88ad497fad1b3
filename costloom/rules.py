"""Business rules for a cost run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Settings that determine which rates are usable and how costs are derived from them.

    Attributes:
        name: Output folder name for the rule set's tables, so that rule sets never overwrite each other.
        arrangements: Accepted values of ``negotiation_arrangement``.
        negotiated_types: Accepted values of ``negotiated_type``; defaults to the dollar-denominated types.
        excluded_code_types: Excluded values of ``billing_code_type``; defaults to revenue codes.
        rate_floor: Exclusive lower bound for a usable rate.
        rate_ceiling: Exclusive upper bound for a usable rate.
        trim_map_billing_codes: Ignore leading spaces in the billing codes of the specialty map.
        clamp_generic_costs: Clamp market-wide costs to the specification's cost bounds.
        provider_costs_from_max: Derive all of a provider's variation costs from its maximum group prices.
    """

    name: str = "base"
    arrangements: tuple[str, ...] = ("ffs",)
    negotiated_types: tuple[str, ...] = ("fee schedule", "negotiated", "derived")
    excluded_code_types: tuple[str, ...] = ("RC",)
    rate_floor: float = 0.0
    rate_ceiling: float = 1_000_000.0
    trim_map_billing_codes: bool = False
    clamp_generic_costs: bool = False
    provider_costs_from_max: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"a rule set's name must be a single word, not {self.name!r}"
            )
        if not 0 <= self.rate_floor < self.rate_ceiling:
            raise ValueError(
                "the rate floor must be at least 0 and below the rate ceiling"
            )


BASE = Rules()

REVISED = Rules(
    name="revised",
    rate_ceiling=50_000.0,
    trim_map_billing_codes=True,
    clamp_generic_costs=True,
    provider_costs_from_max=True,
)
