"""SQL expressions for order statistics on sorted values."""

from collections.abc import Callable


def quantile_ranks(count: str, step: str | int, num_quantiles: int) -> tuple[str, str]:
    """Return SQL for the zero-based floor and ceiling ranks of the quantile `step / num_quantiles`.

    Integer arithmetic avoids floating-point error at whole-number positions such as 0.3 * 10.
    """
    position = f"(bigint({count}) - 1) * {step}"
    return (
        f"(({position}) div {num_quantiles})",
        f"(({position} + {num_quantiles - 1}) div {num_quantiles})",
    )


def quantile(
    value_at: Callable[[str], str], count: str, step: str | int, num_quantiles: int
) -> str:
    """Return SQL for the linearly interpolated quantile `step / num_quantiles` of `count` values.

    `value_at` maps a rank expression to an expression for the value at that rank.
    """
    lower, upper = map(value_at, quantile_ranks(count, step, num_quantiles))
    fraction = f"((bigint({count}) - 1) * {step} % {num_quantiles} / {num_quantiles})"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def array_quantile(values: str, step: str | int, num_quantiles: int) -> str:
    """Return SQL for the quantile `step / num_quantiles` of a sorted array without nulls (null if empty)."""
    return quantile(
        lambda rank: f"get({values}, int({rank}))",
        f"size({values})",
        step,
        num_quantiles,
    )


def longest_run_length(values: str) -> str:
    """Return SQL that counts occurrences of the most frequent element of a sorted array in a single pass."""
    indices = f"transform({values}, (element, place) -> place)"
    return f"aggregate({indices}, 0, (run, place) -> if({values}[place] = {values}[place - run], run + 1, run))"
