"""SQL expressions for words and lines, shared by the text operators."""

from __future__ import annotations

BLANK = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def words(text: str) -> str:
    """Build SQL that splits ``text`` on ASCII whitespace. A null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{NON_WHITESPACE_PATTERN}+', 0)"


def split_lines(text: str) -> str:
    """Build SQL that splits ``text`` on line feeds. A null text gives one empty line."""
    return rf"split(coalesce({text}, ''), '\n')"


def has_word(text: str) -> str:
    return f"{text} RLIKE r'{NON_WHITESPACE_PATTERN}'"


def remove_at_indexes(items: str, indexes: str) -> str:
    """Build SQL that removes the elements at ascending ``indexes`` from ``items`` in linear time."""
    return f"""flatten(zip_with(
        concat(array(-1), {indexes}), concat({indexes}, array(size({items}))),
        (cut, next_cut) -> slice({items}, cut + 2, next_cut - cut - 1)))"""
