"""URL parsing helpers. Input is untrusted, so none of these fail on a malformed URL."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    substring_index,
    translate,
)

from viewmart.functions import ColumnOrName, as_column

# The warehouse defines a domain as everything between the scheme and the next slash.
DOMAIN_PATTERN = r"https?://([^/]+)"


def referrer_domain(url: ColumnOrName) -> Column:
    """Extract the URL's domain verbatim, including any port or user name; '' if it has none."""
    return regexp_extract(url, DOMAIN_PATTERN, 1)


def strip_query_and_fragment(url: ColumnOrName) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract a query parameter's first value without decoding it; null if missing or empty."""
    pattern = rf"^[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)"
    return null_if_empty(regexp_extract(url, pattern, 1))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
