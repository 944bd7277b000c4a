"""Column expressions for parsing URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, regexp_replace

from ledgermill.functions.columns import ColumnOrName
from ledgermill.llm.frames import ascii_lower

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w{1,32};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"(?i)<meta\b(?=[^<>]*?content-language)"
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


def extract_url_host(url: ColumnOrName) -> Column:
    """Return the lowercased URL host, or an empty string if there is none.

    The host is everything after the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_url_path(url: ColumnOrName) -> Column:
    """Return the URL path without the query or fragment, or an empty string if there is none."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def extract_visible_text(html: ColumnOrName) -> Column:
    """Replace HTML tags, scripts, styles, comments and entities with spaces."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: ColumnOrName) -> Column:
    """Return the language code from ``<html>``, falling back to ``<meta>``, or null if absent."""
    codes = (
        regexp_extract(html, pattern, 1) for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return ascii_lower(coalesce(*(nullif(code, lit("")) for code in codes)))
