"""Exceptions that fail an entire job or load. Message-level errors are recorded as dead letters instead."""


class PermanentError(Exception):
    """A failure that would recur on retry, so streams do not retry it."""


class ConfigError(PermanentError, ValueError):
    """A rule, key or argument is invalid. Raised before any message is read."""


class TemporaryError(RuntimeError):
    """A destination is temporarily unable to accept writes. The load stays unacknowledged and is retried."""


class DuplicateKeyError(PermanentError):
    """A direct merge violated the target table's unique key constraint. Nothing was written."""


def require(condition: object, message: str) -> None:
    """Raise a ConfigError with `message` unless `condition` holds."""
    if not condition:
        raise ConfigError(message)


def require_choice(label: str, value: object, choices: tuple[str, ...]) -> None:
    """Raise a ConfigError unless `value` is one of `choices`."""
    require(
        value in choices, f"{label} must be one of {', '.join(choices)}, not {value!r}"
    )


def require_limits(settings: object, *names: str) -> None:
    """Raise a ConfigError unless each named setting is a non-negative integer, or None for no limit."""
    for name in names:
        value = getattr(settings, name)
        require(
            value is None or (type(value) is int and value >= 0),
            f"{name} cannot be {value!r}",
        )
