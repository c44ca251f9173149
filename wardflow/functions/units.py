"""Rules for converting weights, temperatures and lengths to metric units."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import when

EXACT_PLACES = 15


@dataclass(frozen=True)
class UnitRule:
    """A rule that converts a value to `unit` as (value - offset) * factor / divisor.

    The rule applies to units whose lowercased, untrimmed name matches one of the LIKE patterns
    in `spellings`, regardless of the item measured.
    """

    name: str
    spellings: tuple[str, ...]
    unit: str
    factor: Decimal
    divisor: int = 1
    offset: int = 0

    def fits(self, lower_case_unit: Column) -> Column:
        """Check whether a unit matches any of this rule's patterns."""
        return reduce(or_, map(lower_case_unit.like, self.spellings))

    def convert(self, value: Column) -> Column:
        """Convert a double to the target unit."""
        scaled = (value - self.offset if self.offset else value) * float(self.factor)
        return scaled / self.divisor if self.divisor != 1 else scaled

    def convert_exactly(self, value: Column) -> Column:
        """Convert a decimal(20,8) using decimal arithmetic, rounding HALF_UP to 15 places."""
        scaled = (value - Decimal(self.offset)) * self.factor
        # This cast gives the quotient a scale above 20, so only the final cast rounds.
        quotient = scaled.cast("decimal(33,20)") / Decimal(self.divisor)
        return quotient.cast(f"decimal(38,{EXACT_PLACES})")


# Unit patterns, metric units and conversion factors. The "?" in "?f" is a misencoded degree sign.
OUNCES = UnitRule("ounces", ("%oz%",), "kg", Decimal("0.45359237"), divisor=16)
POUNDS = UnitRule("pounds", ("%lbs%",), "kg", Decimal("0.45359237"))
FAHRENHEIT = UnitRule(
    "fahrenheit", ("%deg%f%", "?f"), "Deg C", Decimal(5), divisor=9, offset=32
)
INCHES = UnitRule("inches", ("in", "%inch%"), "cm", Decimal("2.54"))

# The first matching rule takes precedence, so "lbs/oz" is treated as ounces.
UNIT_RULES = (OUNCES, POUNDS, FAHRENHEIT, INCHES)


def classify_unit(
    lower_case_unit: Column, rules: Sequence[UnitRule] = UNIT_RULES
) -> Column:
    """Return the name of the first rule that matches a unit, or null if none does."""
    return _build_case_when([(rule.fits(lower_case_unit), rule.name) for rule in rules])


def case_by_rule(
    rule_name: Column,
    result_fn: Callable[[UnitRule], Column | str],
    rules: Sequence[UnitRule] = UNIT_RULES,
) -> Column:
    """Build a CASE mapping each rule name to `result_fn(rule)`; callers can chain `otherwise`."""
    return _build_case_when(
        [(rule_name == rule.name, result_fn(rule)) for rule in rules]
    )


def _build_case_when(cases: Sequence[tuple[Column, Column | str]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))
