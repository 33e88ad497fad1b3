"""SQL expressions for text processing."""

from collections.abc import Sequence
from unicodedata import normalize

# Accented lowercase Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xE0, 0x180))
    if c.islower() and len(normalize("NFD", c)) > 1
)
_UNACCENTED = "".join(normalize("NFD", letter)[0] for letter in _ACCENTED)


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Sequence[str]) -> str:
    """Build a SQL ``IN`` predicate on ``column``, or ``false`` if ``values`` is empty."""
    return f"({column} IN ({', '.join(map(quoted, values))}))" if values else "false"


def normalize_place_name(column: str) -> str:
    """Trim and uppercase a city or state name, converting an empty result to null."""
    return f"nullif(upper(trim({column})), '')"


def to_partition_name(column: str) -> str:
    """Convert text of any length to a partition directory name: a readable prefix plus a hash to avoid collisions."""
    return f"left(regexp_replace({column}, '[^A-Za-z0-9]+', '_'), 40) || '-' || left(md5({column}), 16)"


def normalize_text(column: str) -> str:
    """Split text into lowercase words without accents or punctuation; "L.L.C." and "Mary's" are each one word."""
    source_chars = quoted(_ACCENTED + ".'")
    return rf"regexp_extract_all(translate(lower({column}), {source_chars}, '{_UNACCENTED}'), r'[\p{{L}}\p{{N}}]+', 0)"
