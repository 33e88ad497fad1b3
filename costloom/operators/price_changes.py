"""Compare patient-facing prices between releases and validate that a new release can replace the current one.

A price has three *components*: the provider's own cost, the market cost of the other side, and the contributing cost.
A provider's price can therefore change even if none of its rates did; the components distinguish the two cases.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.errors import IntegrityError

_KEY = ("npi", "encounter_variation_code", "side")

# Components of a linked row's median price.
_PRICE_COMPONENTS = {
    "own": "if(prof_npi IS NULL, facility_med, prof_med)",
    "market": "if(prof_npi IS NULL, prof_med, facility_med)",
    "contributing": "contributing_med",
}

# Decimal places used to compare amounts. Smaller differences are floating-point noise from summation order.
_PRICE_DIGITS = 6


@dataclass(frozen=True)
class Tolerance:
    """Maximum fractions of current prices that a new release may remove, or change by more than ``jump_factor``."""

    most_lost: float = 1.0
    most_jumped: float = 1.0
    jump_factor: float = 2.0

    def __post_init__(self) -> None:
        if not (
            0 <= self.most_lost <= 1
            and 0 <= self.most_jumped <= 1
            and self.jump_factor >= 1
        ):
            raise ValueError(
                "most_lost and most_jumped must be from 0 to 1, and jump_factor at least 1"
            )

    @property
    def allows_anything(self) -> bool:
        """Whether every release passes these thresholds."""
        return self.most_lost == self.most_jumped == 1


def compare_prices(old_costs: DataFrame, new_costs: DataFrame) -> DataFrame:
    """Return the lowest old and new price for each provider, variation and side in either linked cost table.

    ``change`` is added, removed, raised, lowered or same. The three component changes sum to the price change, and
    are null unless both tables have a price. Price ties are broken by lowest own cost, then by lowest market cost.
    Missing components count as zero, and a null variation is treated as a regular key value.

    Uses a single aggregation instead of a join, so skewed providers are partially aggregated before the shuffle.
    """
    prices = _select_prices(old_costs, is_new=False).unionByName(
        _select_prices(new_costs, is_new=True)
    )
    min_prices = prices.groupBy(*_KEY).agg(
        expr("min(offer) FILTER (WHERE NOT is_new) AS earlier"),
        expr("min(offer) FILTER (WHERE is_new) AS later"),
    )
    return min_prices.selectExpr(
        *_KEY,
        "earlier.price AS old_price",
        "later.price AS new_price",
        """CASE
            WHEN earlier IS NULL THEN 'added'
            WHEN later IS NULL THEN 'removed'
            WHEN later.price > earlier.price THEN 'raised'
            WHEN later.price < earlier.price THEN 'lowered'
            ELSE 'same'
        END AS change""",
        *(
            f"round(later.{name} - earlier.{name}, {_PRICE_DIGITS}) AS {name}_change"
            for name in _PRICE_COMPONENTS
        ),
    )


def verify_within_tolerance(changes: DataFrame, tolerance: Tolerance) -> None:
    """Raise :class:`IntegrityError` if :func:`compare_prices` output exceeds ``tolerance``, ignoring added prices."""
    factor = f"{tolerance.jump_factor}D"
    counts = changes.agg(
        expr("count(old_price) AS prices"),
        expr("count_if(change = 'removed') AS lost"),
        expr(
            f"count_if(new_price > old_price * {factor} OR old_price > new_price * {factor}) AS jumped"
        ),
    ).first()
    checks = {
        "be lost": (counts.lost, tolerance.most_lost),
        f"move by more than a factor of {tolerance.jump_factor:g}": (
            counts.jumped,
            tolerance.most_jumped,
        ),
    }
    violations = [
        f"{count} of {counts.prices} prices would {outcome}, and a share of {max_fraction:g} may"
        for outcome, (count, max_fraction) in checks.items()
        if count and count / counts.prices > max_fraction
    ]
    if violations:
        raise IntegrityError("; ".join(violations))


def _select_prices(linked_costs: DataFrame, is_new: bool) -> DataFrame:
    components = {
        name: f"coalesce({cost}, 0)" for name, cost in _PRICE_COMPONENTS.items()
    }
    amounts = {"price": " + ".join(components.values()), **components}
    struct_fields = ", ".join(
        f"round({amount}, {_PRICE_DIGITS}) AS {name}"
        for name, amount in amounts.items()
    )
    return linked_costs.selectExpr(
        "coalesce(prof_npi, facility_npi) AS npi",
        "encounter_variation_code",
        "if(prof_npi IS NULL, 'facility', 'professional') AS side",
        f"{is_new} AS is_new",
        f"struct({struct_fields}) AS offer",
    )
