"""Date and time expressions that do not depend on the session time zone."""

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def hours_between(start: str, end: str) -> str:
    """Return SQL for the hours elapsed from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_HOUR})"


def parse_iso_date(column: str) -> str:
    """Parse ``column`` strictly as yyyy-mm-dd. Other formats and invalid dates become null."""
    return rf"if({column} RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', try_cast({column} AS DATE), NULL)"
