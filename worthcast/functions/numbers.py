"""SQL expressions for numeric and monetary values. Missing values are always null, never NaN or infinity."""

from worthcast.functions.sql import text

DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"(CASE WHEN abs({value}) < double('Infinity') THEN {value} END)"


def parse_decimal(field: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or not finite.

    This is stricter than a cast, which also accepts `1d`, `NaN` and hexadecimal numbers.
    """
    return f"(CASE WHEN {field} RLIKE {text(DECIMAL_PATTERN)} THEN {finite_or_null(f'try_cast({field} AS double)')} END)"


def round_money(amount: str) -> str:
    """Round an amount to the nearest cent by scaling it by 100 and rounding half to even."""
    return f"(rint(({amount}) * 100) / 100)"


def money_sum(amount: str, weight: str | None = None) -> str:
    """Sum finite amounts independently of row order, counting each `weight` times. Return 0 if there are none.

    Whole cents sum exactly in a double. The remainder, which is zero for a price in dollars
    and cents, is summed separately.
    """
    cents = f"(CASE WHEN abs({amount}) < 1e13 THEN rint(({amount}) * 100) ELSE 0 END)"
    multiplier = f" * {weight}" if weight else ""
    return f"coalesce(sum({cents}{multiplier}) / 100 + sum((({amount}) - {cents} / 100){multiplier}), 0)"


def mean_of_rates(rate: str) -> str:
    """Average values on the order of 1, independently of row order.

    The high-order and low-order bits are summed separately, so each sum has enough precision to stay exact.
    """
    high_bits = f"(rint({rate} * {2**24}) / {2**24})"
    return f"try_divide(sum({high_bits}) + sum({rate} - {high_bits}), count({rate}))"


def has_distinct_values(value: str) -> str:
    """Check whether a group has at least two distinct values. Variance can be nonzero from rounding error alone."""
    return f"(min({value}) < max({value}))"


def round_to_significant_bits(value: str, bits: int) -> str:
    """Round a value to `bits` significant bits using Veltkamp splitting.

    The mapping is monotonic, so it quantizes values of any magnitude onto a logarithmic grid
    with only three arithmetic operations.
    """
    clamped = f"greatest(least({value}, 1e290), -1e290)"
    scaled = f"({clamped} * {2 ** (53 - bits) + 1}D)"
    return f"({scaled} - ({scaled} - {clamped}))"
