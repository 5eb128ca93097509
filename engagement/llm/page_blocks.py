"""The leaf blocks of a web page: runs of text between block-level tags, and where they stand.

Broken markup is taken as browsers take it where that matters for text: tags may stay open,
close in the wrong order or be cut off by the end of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

#: Elements that show no running text: code, styles, form controls, graphics, the window title.
_SILENT = "script|style|noscript|template|textarea|select|button|svg|math|iframe|object|title"
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that other elements may stand in, and elements that hold text or table parts.
_CONTAINERS = frozenset(
    "html body main article section aside nav header footer div form fieldset ul ol dl table figure details dialog".split()
)
_TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre address figcaption summary legend".split()
)
#: A start tag ends open elements of these kinds that it can not stand in.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
}
_BREAKS = frozenset({"br", "hr"})


class Block(NamedTuple):
    """One block's text and what the extractor knows of its place."""

    text: str
    #: ``in:<tag>`` and ``name:<word>`` of everything around the block, and ``at:...`` of the
    #: innermost container.
    around: frozenset[str]
    #: The element that holds the block.
    tag: str
    #: Numbers the innermost container around the block.
    container: int
    #: Characters that stand in links.
    linked: int


class _Open(NamedTuple):
    tag: str
    around: frozenset[str]
    container: int


@lru_cache(maxsize=50_000)
def _around(parent: frozenset[str], tag: str, attributes: str) -> frozenset[str]:
    """What stands around the blocks of a new element."""
    found = {f"in:{tag}"}
    for match in _NAMES.finditer(attributes):
        found.update(f"name:{word.lower()}" for word in _NAME.findall(match[1] or match[2] or match[3] or ""))
    if tag not in _CONTAINERS:
        return parent | found
    return frozenset(x for x in parent if not x.startswith("at:")) | found | {f"at:{x}" for x in found}


def leaf_blocks(page: str) -> Iterator[Block]:
    """The page's blocks in order, with character references decoded and white space as one
    space. Blocks without text are left out."""
    opened = [_Open("body", frozenset(), 0)]
    pieces: list[str] = []
    linked, in_link, at, count = 0, False, 0, 0

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            holder = opened[-1]
            yield Block(text, holder.around, holder.tag, holder.container, min(linked, len(text)))

    def close(tags: tuple[str, ...], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` stands between."""
        if not any(f"in:{tag}" in opened[-1].around for tag in tags):
            return
        for k in range(len(opened) - 1, 0, -1):
            if opened[k].tag in tags:
                del opened[k:]
                return
            if opened[k].tag in within:
                return

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            pieces.append(page[at : match.start()])
            linked += (match.start() - at) * in_link
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            in_link = not match[2]
        elif tag in _BREAKS:
            pieces.append(" ")
        elif tag in _CONTAINERS or tag in _TEXT_BLOCKS:
            yield from block()
            pieces, linked = [], 0
            if match[2]:
                in_link = False
                close((tag,), frozenset() if tag in _CONTAINERS else _CONTAINERS)
                continue
            close(("p",), _CONTAINERS)
            if tag in _ENDS:
                close(_ENDS[tag], _CONTAINERS)
            count += 1
            parent = opened[-1]
            around = _around(parent.around, tag, match[4])
            opened.append(_Open(tag, around, count if tag in _CONTAINERS else parent.container))
    pieces.append(page[at:])
    linked += (len(page) - at) * in_link
    yield from block()
