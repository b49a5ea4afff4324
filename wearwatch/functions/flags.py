"""Expressions for the twelve event flags, which are packed into the bitmask column ``flags`` for shuffles."""

from collections.abc import Iterable, Mapping

from wearwatch.schema import FLAGS

FLAG_MASKS = {flag: 1 << bit for bit, flag in enumerate(FLAGS)}


def has_flag(*names: str) -> str:
    """Check whether at least one of the named flags is set."""
    return f"((flags & {sum(FLAG_MASKS[name] for name in names)}) != 0)"


def pack_flags(conditions: Mapping[str, str]) -> str:
    """Build a bitmask with each named flag set where its condition is true."""
    return " | ".join(
        f"if({condition}, {FLAG_MASKS[name]}, 0)"
        for name, condition in conditions.items()
    )


def unpack_flags(names: Iterable[str], data_type: str = "int") -> list[str]:
    """Unpack the bitmask into one 0/1 or boolean column per named flag."""
    return [f"cast({has_flag(name)} AS {data_type}) AS {name}" for name in names]
