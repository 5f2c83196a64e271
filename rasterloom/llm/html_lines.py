"""Extract the text lines of an HTML page and label each one based on its markup."""

from __future__ import annotations

import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

from rasterloom.llm.html_tags import is_self_closing, parse_attributes, split_tags

# HTML element groups: void elements, block elements (which end a line), elements that render no
# body text, and elements that are boilerplate by definition.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_BLOCK_TAGS = {
    *"address article aside blockquote body caption center dd details dialog div dl dt".split(),
    *"fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li".split(),
    *"main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split(),
}
_INVISIBLE_TAGS = {
    *"audio button canvas iframe noscript object script select style svg template".split(),
    *"textarea title video".split(),
}
_BOILERPLATE_TAGS = {*"aside dialog footer form header menu nav".split()}

# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = {
    *"alert banner complementary contentinfo dialog menu navigation search".split()
}
_BOILERPLATE_WORDS = {
    *"ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent".split(),
    *"cookie cookies footer header masthead menu modal nav navbar navigation newsletter".split(),
    *"notice pagination popup promo related replies share sidebar social sponsor".split(),
    *"sponsored subscribe".split(),
}

# A class name with one of these words describes a layout, as in "has-sidebar".
_LAYOUT_WORDS = {"has", "no", "with", "without"}

# Elements whose end tag may be omitted before a sibling.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"}) | {
    "tr": {"tr"}
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_LINK_DENSITY = 0.7
_MIN_ARTICLE_TEXT_RATIO = 0.25


class LineLabel(IntEnum):
    """A line's markup-based classification: excluded, undecided, or declared article content."""

    EXCLUDED = 0
    OPEN = 1
    DECLARED = 2


class Line(NamedTuple):
    text: str
    standing: LineLabel


class _Scope(NamedTuple):
    """An open element and the properties inherited by the text inside it."""

    tag: str = ""
    block: str = ""
    unseen: bool = False
    furniture: bool = False
    main: bool = False
    article: bool = False
    link: bool = False


class _AttributeHints(NamedTuple):
    """Classification hints parsed from an element's attributes."""

    names: str = ""
    role: str = ""
    hidden: bool = False
    article_body: bool = False
    href: bool = False


class _Block(NamedTuple):
    text: str
    scope: _Scope
    mostly_links: bool


def page_lines(html: str | None) -> list[Line]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    blocks = _BlockParser().read(html or "")
    content = [block for block in blocks if not block.scope.furniture]
    has_article = _contains_main_text(
        [block for block in content if block.scope.article], content
    )
    has_main = _contains_main_text(
        [block for block in content if block.scope.main], content
    )

    def classify_block(block: _Block) -> LineLabel:
        if block.scope.furniture:
            return LineLabel.EXCLUDED
        if has_article:
            in_article = block.scope.article or block.scope.block == "h1"
            return LineLabel.DECLARED if in_article else LineLabel.EXCLUDED
        is_excluded = block.mostly_links or (has_main and not block.scope.main)
        return LineLabel.EXCLUDED if is_excluded else LineLabel.OPEN

    return [Line(block.text, classify_block(block)) for block in blocks]


def _contains_main_text(candidates: list[_Block], content: list[_Block]) -> bool:
    """Check for the headline or enough of the text, since teasers also use article markup."""
    candidate_chars, total_chars = (
        sum(len(block.text) for block in blocks) for blocks in (candidates, content)
    )
    return candidate_chars > _MIN_ARTICLE_TEXT_RATIO * total_chars or any(
        b.scope.block == "h1" for b in candidates
    )


class _BlockParser:
    """Collects the text blocks of one page, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self._blocks: list[_Block] = []
        self._scopes = [_Scope()]
        self._open: dict[str, int] = defaultdict(int)
        self._pending: list[tuple[str, _Scope]] = []

    def read(self, html: str) -> list[_Block]:
        for tag, attributes, text in split_tags(html):
            if tag.startswith("/"):
                self._end(tag[1:])
            elif tag == "br":
                text = " " + text
            elif tag:
                self._start(tag, attributes)
            if text and not self._scopes[-1].unseen:
                self._pending.append((text, self._scopes[-1]))
        self._end_block()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._scopes[-1].block, ()):
                self._end(self._scopes[-1].block)
        if tag not in _VOID_TAGS and not is_self_closing(attributes):
            self._scopes.append(
                _enter_scope(self._scopes[-1], tag, _parse_hints(attributes))
            )
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pending:
            return
        parts, self._pending = self._pending, []
        if len(parts) == 1:
            data, scope = parts[0]
            if text := " ".join(data.split()):
                self._blocks.append(
                    _Block(text, scope, scope.link and any(map(str.isalnum, text)))
                )
            return
        content_parts = [(data, scope) for data, scope in parts if not scope.furniture]
        if any(data.strip() for data, _ in content_parts):
            parts = content_parts
        if text := " ".join("".join(data for data, _ in parts).split()):
            scope = next(scope for data, scope in parts if data.strip())
            link_text = "".join(data for data, scope in parts if scope.link)
            self._blocks.append(_Block(text, scope, _is_link_heavy(link_text, text)))


def _parse_hints(attributes: str) -> _AttributeHints:
    if not attributes:
        return _AttributeHints()
    values = parse_attributes(attributes)
    return _AttributeHints(
        names=f"{values.get('class', '')} {values.get('id', '')}",
        role=values.get("role", "").lower(),
        hidden="hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
        article_body=values.get("itemprop") == "articleBody",
        href="href" in values,
    )


@lru_cache(maxsize=4096)
def _enter_scope(parent: _Scope, tag: str, hints: _AttributeHints) -> _Scope:
    is_main = tag == "main" or hints.role == "main"
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS | {hints.role} & _BOILERPLATE_ROLES
    if tag not in ("html", "body"):
        boilerplate_markers |= _tokenise_names(hints.names) & _BOILERPLATE_WORDS
    if parent.article or parent.main:
        boilerplate_markers.discard("header")
    return _Scope(
        tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        unseen=parent.unseen or tag in _INVISIBLE_TAGS or hints.hidden,
        furniture=not is_main and (parent.furniture or bool(boilerplate_markers)),
        main=parent.main or is_main,
        article=parent.article or tag == "article" or hints.article_body,
        link=parent.link or (tag == "a" and hints.href),
    )


def _tokenise_names(names: str) -> set[str]:
    words_per_name = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return {
        word
        for words in words_per_name
        if _LAYOUT_WORDS.isdisjoint(words)
        for word in words
    }


def _is_link_heavy(link_text: str, text: str) -> bool:
    """Check whether link density exceeds the limit. Counting stops early once it cannot."""
    n_link_chars = sum(map(str.isalnum, link_text))
    alnum_chars = islice(
        filter(str.isalnum, text), int(n_link_chars / _MAX_LINK_DENSITY) + 1
    )
    return n_link_chars > _MAX_LINK_DENSITY * len(list(alnum_chars))
