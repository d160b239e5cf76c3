"""String helpers for parsing codes, numbers and patterns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def extract_entity_code(center_code: str) -> Column:
    """Extract the legal entity code, which is the cost center code up to the first hyphen."""
    return expr(f"substring_index({center_code}, '-', 1)")


def parse_number(text: str, regex: str, data_type: str) -> Column:
    """Parse a number, returning null unless the whole string matches the regex and fits the data type."""
    return expr(
        rf"IF({text} RLIKE r'\A(?:{regex})\z', try_cast({text} AS {data_type}), NULL)"
    )


def normalize_like_pattern(pattern: str) -> Column:
    """Normalize a user-supplied pattern for ``LIKE``, returning null if it can never match.

    Users may escape any character, but Spark raises an error unless it is a wildcard or a backslash.
    Redundant escapes are removed, and an unescaped trailing backslash makes the result null.
    """
    return expr(
        rf"IF(endswith(replace({pattern}, r'\\', ''), chr(92)), NULL,"
        rf" regexp_replace({pattern}, r'(?s)(\\[%_\\])|\\(.)', '$1$2'))"
    )


def extract_like_literals(pattern: str) -> Column:
    """Split a ``LIKE`` pattern into literal substrings. Any match contains them all and starts with the first."""
    return expr(rf"split({pattern}, r'[%_\\]')")


def split_list(text: str) -> list[str]:
    """Split a comma-separated string into trimmed, deduplicated, non-empty items."""
    return list(
        dict.fromkeys(filter(None, (item.strip(" ") for item in text.split(","))))
    )
