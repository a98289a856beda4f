"""Job exceptions and settings validation."""


class SettingsError(ValueError):
    """A setting is missing or invalid. Raised before any data is read."""


class DataQualityError(RuntimeError):
    """The data violates a constraint that the job depends on. Raised before anything is published."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table after this writer opened it."""


def require_settings(**settings: object) -> None:
    """Raise a :class:`SettingsError` listing any settings that are missing or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or str(value).strip() == ""
    ]
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
