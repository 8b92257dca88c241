"""Exact rational arithmetic, so that order quantities and priorities are unaffected by floating-point error."""

import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike, column, first_match


def to_exact_decimal(value: ColumnLike, places: int = 0) -> Column:
    """Cast ``value`` to a decimal wide enough for any 64-bit integer, so products of such values do not overflow."""
    return column(value).cast(f"decimal({20 + places}, {places})")


def round_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers and round half to even. Return null if the denominator is 0.

    While the scaled numerator is below 2**52, a single floating-point division cannot move the result onto or across
    a rounding midpoint. ``Ratio`` has no such limit, at the cost of decimal arithmetic.
    """
    return F.rint(F.try_divide(numerator * 10**places, denominator)) / 10**places


def round_double(value: Column, places: int) -> Column:
    """Round the exact binary value of a double half to even. ``bround`` would round its shortest decimal string."""
    formatted = F.call_function("format_number", value, F.lit("0." + "0" * places))
    return F.coalesce(formatted.try_cast("double"), value)


class Ratio:
    """The exact quotient of two decimal columns. Evaluates to null when the denominator is 0."""

    def __init__(self, numerator: Column, denominator: Column) -> None:
        self.numerator = F.when(denominator < 0, -numerator).otherwise(numerator)
        self.denominator = F.when(denominator != 0, F.abs(denominator))

    def value(self) -> Column:
        """Return the quotient as a double."""
        return self.numerator.cast("double") / self.denominator.cast("double")

    def whole(self) -> Column:
        """Return the quotient as an integer, rounded half to even."""
        return self._nearest(self.numerator).cast("bigint")

    def rounded(self, places: int) -> Column:
        """Return the quotient as a double, rounded half to even to ``places`` decimal places."""
        return self._nearest(self.numerator * 10**places).cast("double") / 10**places

    def tier(
        self, thresholds: Mapping[str, int], otherwise: str, inclusive: bool = False
    ) -> Column:
        """Return the first tier whose threshold is greater than the quotient, or equal to it if ``inclusive``."""
        compare = operator.le if inclusive else operator.lt
        rules = {
            tier: compare(self.numerator, self.denominator * threshold)
            for tier, threshold in thresholds.items()
        }
        return first_match(rules, otherwise)

    def _nearest(self, numerator: Column) -> Column:
        # Round half to even by adding 0, 1 or 2 to the largest even integer at or below the quotient.
        remainder = F.pmod(numerator, self.denominator * 2)
        increment = first_match(
            {
                0: remainder * 2 <= self.denominator,
                1: remainder * 2 < self.denominator * 3,
            },
            2,
        )
        return (numerator - remainder) / self.denominator + increment
