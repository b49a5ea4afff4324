"""SQL expressions for finiteness checks, strict number parsing and rounding."""

_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"


def is_finite(value: str) -> str:
    """Return a predicate that is false for NaN and +/-Infinity, and null for null. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and +/-Infinity with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal (sign, digits, fraction, exponent). Any other input yields null."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_integer(text: str, max_digits: int, signed: bool) -> str:
    """Parse an integer of ASCII digits. Any other input, including surrounding whitespace, yields null."""
    pattern = rf"\A{'[+-]?' if signed else ''}[0-9]{{1,{max_digits}}}\z"
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS bigint), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide in double precision, yielding null where the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def round_half_away(value: str, scale: int) -> str:
    """Round half away from zero, even when floating-point error leaves the value just short of the midpoint."""
    return f"round({value} + signum({value}) * 1e-9, {scale})"
