"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def micros_between(start: str, end: str) -> str:
    return f"((({end}) - ({start})) div {_MICROSECOND})"


def hours_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / {HOUR}D)"


def epoch_micros(timestamp: str) -> str:
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    return f"({_EPOCH} + {_MICROSECOND} * ({micros}))"


def period_index(timestamp: str, period_micros: int) -> str:
    """Return the index of the ``period_micros``-long period containing the timestamp, counted from the Unix epoch."""
    return floor_div(epoch_micros(timestamp), period_micros)


def parse_timestamp(
    text: str, separator: str, fraction_digits: int, suffix: str = ""
) -> str:
    """Parse ``yyyy-MM-dd<separator>HH:mm:ss[.fraction]<suffix>``, truncating to microseconds.

    Any other format, or an invalid date or time, yields null.
    """
    date_pattern = r"(?!0000)\d{4}-\d\d-\d\d"
    time_pattern = r"\d\d:\d\d:\d\d"
    pattern = rf"\A{date_pattern}{separator}{time_pattern}(?:\.\d{{1,{fraction_digits}}})?{suffix}\z"
    without_suffix = f"substring_index({text}, '{suffix}', 1)" if suffix else text
    return f"if({text} RLIKE r'{pattern}', try_cast({without_suffix} AS timestamp_ntz), NULL)"


def instant_text(timestamp: str) -> str:
    """Format a timestamp as ISO-8601 UTC, using the shortest exact fraction of 0, 3 or 6 digits."""
    micros = epoch_micros(timestamp)
    width = f"CASE WHEN {micros} % {SECOND} = 0 THEN 19 WHEN {micros} % 1000 = 0 THEN 23 ELSE 26 END"
    return f"concat(rpad(replace(cast({timestamp} AS string), ' ', 'T'), {width}, '0'), 'Z')"
