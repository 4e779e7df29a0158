"""Exact arithmetic on monetary amounts stored as doubles.

Each double is interpreted as its shortest decimal representation. For summation, it is split into
26-digit *limbs*, least significant first, and each limb is summed as a decimal integer. The limbs
span the 52nd decimal place to the largest double, so results are exact to the cent regardless of
magnitude or row order.

A full limb array takes about 450 bytes per group, although a double occupies at most two limbs.
High-cardinality aggregations therefore pre-aggregate by `limb_offset` into two-limb subtotals.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.strict_json import bind

_LIMB_DIGITS = 26
_DECIMAL_PLACES = 2 * _LIMB_DIGITS
_SUM_TYPE = "decimal(38,0)"

# Number of limbs needed for any double and for any value in [0, 1], respectively.
AMOUNT_LIMBS, SCORE_LIMBS = 14, 3

# A 12-digit factor leaves 25 digits for the price. Maps each price upper bound to a lossless type.
_PRICE_TYPES = {1e3: "decimal(25,22)", 1e11: "decimal(25,14)", 1e19: "decimal(25,6)"}
_FACTOR_TYPE = "decimal(12,2)"


def is_non_finite(value: Column) -> Column:
    """Check whether a double is NaN or infinite. Returns false for null."""
    # Spark orders NaN above infinity.
    return value.isNotNull() & (F.abs(value) >= float("inf"))


def _mantissa_and_exponent(amount: Column) -> tuple[Column, Column]:
    """Split a double into mantissa and exponent, mapping infinity just beyond the double range."""
    parts = F.split(
        F.replace(amount.cast("string"), F.lit("Infinity"), F.lit("1.0E311")), "E"
    )
    return parts[0], F.coalesce(F.get(parts, 1).cast("int"), F.lit(0))


def to_digits(amount: Column) -> Column:
    """Convert a non-negative amount to a fixed-point digit string with scale `_DECIMAL_PLACES`."""
    mantissa, exponent = _mantissa_and_exponent(F.abs(amount))
    length = F.instr(mantissa, ".") + exponent + (_DECIMAL_PLACES - 1)
    return F.rpad(F.replace(mantissa, F.lit(".")), length, "0")


def _split_limbs(digits: Column, num_limbs: int) -> list[Column]:
    """Split a digit string into limbs. Unused limbs beyond the first `SCORE_LIMBS` are null."""
    padded = F.lpad(digits, num_limbs * _LIMB_DIGITS, "0")
    length = F.length(digits)

    def get_limb(index: int) -> Column:
        value = F.substring(padded, -(index + 1) * _LIMB_DIGITS, _LIMB_DIGITS).cast(
            _SUM_TYPE
        )
        return (
            value
            if index < SCORE_LIMBS
            else F.when(length > index * _LIMB_DIGITS, value)
        )

    return [get_limb(index) for index in range(num_limbs)]


def sum_limbs(digits: Column, num_limbs: int = AMOUNT_LIMBS) -> Column:
    """Aggregate digit strings from `to_digits` into an exact total, as a limb array."""
    return F.array(*map(F.sum, _split_limbs(digits, num_limbs)))


def merge_limb_sums(totals: Column, num_limbs: int = AMOUNT_LIMBS) -> Column:
    """Aggregate partial sums from `sum_limbs` into an exact total."""
    return F.array(*(F.sum(totals[index]) for index in range(num_limbs)))


def added_amounts(amount: Column) -> Column:
    """Aggregate non-negative amounts into an exact total, as a limb array."""
    return sum_limbs(to_digits(amount))


def limb_offset(digits: Column) -> Column:
    """Return the number of limbs below the two most significant. These lower limbs are all zero."""
    return F.greatest(F.ceil(F.length(digits) / _LIMB_DIGITS).cast("int") - 2, F.lit(0))


def subtotal(digits: Column) -> Column:
    """Aggregate `to_digits` strings with the same `limb_offset` into an exact subtotal."""
    offset = limb_offset(digits)
    high_digits = F.left(digits, F.length(digits) - offset * _LIMB_DIGITS)
    return F.struct(
        F.max(offset).alias("magnitude"), sum_limbs(high_digits, 2).alias("limbs")
    )


def added_subtotals(subtotals: Column) -> Column:
    """Aggregate one `subtotal` per limb offset into an exact total, as a limb array.

    There are 13 possible offsets, so a group collects at most 13 subtotals regardless of row count.
    """
    zero = F.lit(0).cast(_SUM_TYPE)

    def add_subtotal(acc: Column, partial_sum: Column) -> Column:
        limbs = F.concat(
            F.array_repeat(zero, partial_sum["magnitude"]), partial_sum["limbs"]
        )
        return F.zip_with(acc, limbs, lambda a, b: F.coalesce(a + b, a, b))

    return F.aggregate(
        F.collect_list(subtotals), F.array_repeat(zero, SCORE_LIMBS), add_subtotal
    )


def _limbs_to_digits(total: Column) -> Column:
    """Propagate carries and return the total as a digit string, starting with "-" if negative."""
    base = F.lit(Decimal(10**_LIMB_DIGITS))

    def propagate_carry(acc: Column, limb: Column) -> Column:
        value = limb + acc["carry"]
        remainder = F.pmod(value, base)
        text = F.concat(
            F.lpad(remainder.cast("string"), _LIMB_DIGITS, "0"), acc["text"]
        )
        carry = F.call_function("div", value - remainder, base)
        return F.struct(carry.alias("carry"), text.alias("text"))

    initial = F.struct(F.lit(0).cast("long").alias("carry"), F.lit("").alias("text"))
    return F.aggregate(
        F.array_compact(total),
        initial,
        propagate_carry,
        lambda acc: F.concat(acc["carry"], acc["text"]),
    )


def _truncate_total(total: Column, scale: int) -> Column:
    """Return the digits of a non-negative total, truncated to `scale` decimal places."""
    return bind(
        _limbs_to_digits(total),
        lambda text: F.left(text, F.length(text) - (_DECIMAL_PLACES - scale)),
    )


def _digits_to_double(digits: Column, scale: int) -> Column:
    return F.concat(F.lit("0"), digits, F.lit(f"E-{scale}")).cast("double")


def to_cents(total: Column) -> Column:
    """Round a non-negative total half up to cents. Returns null for an empty sum."""
    half_cent = F.lit(Decimal(5 * 10 ** (_LIMB_DIGITS - 3)))
    adjusted = F.transform(
        total, lambda limb, i: F.when(i == 1, limb + half_cent).otherwise(limb)
    )
    return F.when(
        total[0].isNotNull(), _digits_to_double(_truncate_total(adjusted, 2), 2)
    )


def to_double(total: Column) -> Column:
    """Convert a non-negative total to the nearest double. Returns 0 for an empty sum."""
    return _digits_to_double(_limbs_to_digits(total), _DECIMAL_PLACES)


def exact_sum(
    amount: Column, sum_fn: Callable[[Column], Column] = added_amounts
) -> Column:
    """Aggregate non-negative amounts into an exact sum, returned as a double (0 if empty).

    Pass `added_subtotals` as `sum_fn` for pre-aggregated subtotals.
    """
    return to_double(sum_fn(amount))


def exact_difference(
    amount: Column,
    deduction: Column,
    sum_fn: Callable[[Column], Column] = added_amounts,
) -> Column:
    """Sum `amount` and subtract the aggregate expression `deduction`.

    The result is rounded to cents, half away from zero. See `exact_sum` for `sum_fn`.
    """

    def subtract(left: Column, right: Column) -> Column:
        return F.coalesce(left - right, left, 0 - right)

    def round_signed(total: Column) -> Column:
        negative = 0.0 - to_cents(F.transform(total, lambda limb: 0 - limb))
        return F.when(_limbs_to_digits(total).startswith("-"), negative).otherwise(
            to_cents(total)
        )

    deduction_limbs = bind(
        to_digits(deduction),
        lambda digits: F.array(*_split_limbs(digits, AMOUNT_LIMBS)),
    )
    return bind(F.zip_with(sum_fn(amount), deduction_limbs, subtract), round_signed)


def mean_in_thousandths(total: Column, count: Column) -> Column:
    """Return the mean of `count` values in [0, 1], rounded half up to 3 decimals (null if empty).

    Integer division avoids the double rounding that decimal division would introduce.
    """
    half_thousandths = F.call_function(
        "div", _truncate_total(total, 4).try_cast("long"), F.lit(5)
    )
    divisor = F.when(count > 0, 2 * count)
    return F.call_function("div", half_thousandths + count, divisor) / 1000.0


def product_in_cents(price: Column, factor: Column) -> Column:
    """Multiply `price` by `factor` (scale <= 2), returning a decimal rounded half up to cents.

    Returns null for prices of 1e19 or more, whose products are integers; see `product_as_double`.
    """
    factor = factor.cast(_FACTOR_TYPE)
    products = (
        F.when(
            F.abs(price) < upper_bound, F.round(price.cast(decimal_type) * factor, 2)
        )
        for upper_bound, decimal_type in _PRICE_TYPES.items()
    )
    return F.coalesce(*products)


def product_as_double(price: Column, factor: Column) -> Column:
    """Return the double nearest to the exact product of `price` and `factor` (scale <= 2)."""
    mantissa, exponent = _mantissa_and_exponent(price)
    digits = (mantissa.try_cast("decimal(25,18)") * factor.cast(_FACTOR_TYPE)).cast(
        "string"
    )
    return F.concat(F.substring_index(digits, "E", 1), F.lit("E"), exponent).cast(
        "double"
    )
