"""Job parameter validation, run before any data is read."""


def require_positive_int(name: str, value: int) -> int:
    """Return ``value`` if it is a positive integer, otherwise raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be an integer of at least 1, not {value!r}")
    return value


def require_threshold(value: float) -> float:
    """Return ``value`` if it is a similarity in (0, 1], otherwise raise ``ValueError``."""
    if not 0 < value <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1, not {value!r}")
    return value
