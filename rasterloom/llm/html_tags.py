"""Tokenise HTML into tags and text in linear time, even for malformed input.

Crawled pages are often truncated or malformed. As in browsers, an unterminated tag, comment or
script extends to the end of the page, so no pattern here has to rescan the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

_TAG_BODY = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_TAG_BODY}(?<!/)> .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?[a-z][^\s/>]*)({_TAG_BODY})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Character references far outside the Unicode range. At a few thousand digits, int() rejects them.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


def split_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each tag's name, its unparsed attributes, and the decoded text that follows it.

    Names are lowercased, with a leading ``/`` for end tags. The name is empty for the start of the
    page, comments, declarations, and entire script and style elements.
    """
    parts = [None, None, None, *_MARKUP.split(_OVERSIZED_CHAR_REF.sub("�", html))]
    for name, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
        yield (name or "").lower(), attributes or "", text and unescape(text)


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercased attribute names to values, using an empty string when there is no value."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def is_self_closing(attributes: str) -> bool:
    """Check whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and _ATTRIBUTE.sub("", attributes).endswith("/")
