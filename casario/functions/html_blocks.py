"""Extracts JSON-LD blocks from an HTML page in a single left-to-right scan.

The pattern consumes everything that can contain a false match (comments, other scripts, raw-text
elements, quoted attribute values) and captures only real blocks. Every quantifier is possessive or
runs to the end of the page, so the scan takes linear time on long and truncated pages.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    substr,
    transform,
)

JSONLD_MEDIA_TYPE = "application/ld+json"

_MEDIA_TYPE = rf"\Q{JSONLD_MEDIA_TYPE}\E"
_TAG_NAME_END = r"(?=[\s/>])"
_VALUE = r"""\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:{_VALUE})?+"
_REST_OF_TAG = rf"(?:[^>=]++|{_VALUE})*+"
_ATTRIBUTES_BEFORE_TYPE = rf"(?:(?![\s/]*+(?i:type)[\s/>=]){_ATTRIBUTE})*+"
_JSONLD_TYPE = rf"""[\s/]*+(?i:type)\s*+=\s*+(?:"{_MEDIA_TYPE}"|'{_MEDIA_TYPE}'|{_MEDIA_TYPE}(?=[\s>]))"""


def _element_content_pattern(element: str) -> str:
    # Java runs an atomic group around a greedy class as one tight loop, unlike `[^<]++`.
    return rf"(?:(?>[^<]+)|<(?!/(?i:{element}){_TAG_NAME_END}))*+"


_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
# Capture the '>' of the opening tag to distinguish an empty block from no block.
_JSONLD_SCRIPT = (
    rf"(?i:script){_TAG_NAME_END}{_ATTRIBUTES_BEFORE_TYPE}{_JSONLD_TYPE}{_REST_OF_TAG}"
    rf"(>{_element_content_pattern('script')})</[^>]*+>"
)
_RAW_TEXT_ELEMENTS = [
    rf"(?i:{element}){_TAG_NAME_END}{_REST_OF_TAG}{_element_content_pattern(element)}"
    for element in ("script", "style", "textarea", "title")
]
_OTHER_TAG = rf"[a-zA-Z]{_REST_OF_TAG}"
_MARKUP = (
    "(?s)<(?:"
    + "|".join([_COMMENT, _JSONLD_SCRIPT, *_RAW_TEXT_ELEMENTS, _OTHER_TAG])
    + ")"
)


def jsonld_blocks(html: Column) -> Column:
    """Extract the trimmed bodies of closed JSON-LD scripts in document order; empty for null HTML."""
    captures = regexp_extract_all(coalesce(html, lit("")), lit(_MARKUP), 1)
    return transform(
        array_remove(captures, ""),
        lambda capture: btrim(substr(capture, lit(2)), lit(" \t\r\n")),
    )
