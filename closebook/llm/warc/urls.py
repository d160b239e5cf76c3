"""URL normalization for WARC headers and index keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substring_index,
    trim,
)

from closebook.llm.corpus import sanitize_text

NO_URL = "about:blank"

# Group 1 captures the host and port; group 2 captures the path and query.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"


def target_uri(column: str) -> Column:
    """Return a header-safe URL, or ``about:blank`` if missing. Whitespace and control characters become %20."""
    cleaned = regexp_replace(trim(sanitize_text(column)), r"[\x00-\x20\x7F]", "%20")
    return coalesce(nullif(cleaned, lit("")), lit(NO_URL))


def url_key(uri: Column) -> Column:
    """Return a SURT-style key, such as ``org,example,blog)/path?a=1&b=2``, so a domain's URLs sort together.

    Ignores case, scheme, user info, a leading "www.", default ports, query parameter order and the fragment.
    """
    authority, path_and_query = (
        regexp_extract(lower(uri), _URL_PATTERN, group) for group in (1, 2)
    )
    port = regexp_extract(authority, r"(:(?!80$|443$)[0-9]+)$", 1)
    host_labels = split(regexp_replace(authority, r"^www\.|:[0-9]*$", ""), r"\.")
    path = coalesce(nullif(substring_index(path_and_query, "?", 1), lit("")), lit("/"))
    query = array_join(
        sort_array(split(regexp_extract(path_and_query, r"(?s)\?(.*)", 1), "&")), "&"
    )
    resource = concat_ws("?", path, nullif(query, lit("")))
    return concat(array_join(reverse(host_labels), ","), port, lit(")"), resource)
