"""Block elements of HTML pages, with the text of each and what describes it."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)

# Elements whose content is never text of the page. The head isn't one: what it may hold has no text
# or is skipped by itself, and its end tag is often left out.
_SKIPPED = frozenset("script style noscript template title textarea select button iframe object svg math canvas audio video".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())

# An opened element ends an open one of these, unless one of the fences lies between.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
_FENCES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}}
_PARAGRAPH_FENCES = frozenset("html td th caption table".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?:/?[a-zA-Z]|[!?])[^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|aria-label|data-part)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_TOKEN = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    tokens: tuple[str, ...] = ()
    part: str = ""  # the value of data-part
    characters: int = 0  # of its own text
    linked: int = 0  # of these, inside links
    children: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)  # element, text; in page order


def parse(html: str) -> Page:
    """The block elements of a page in page order and its blocks of text.

    A block is the text between two ends or beginnings of block elements, inline elements
    included: character references are decoded, white space becomes one space. Broken markup is
    read as browsers do in the common cases: missing end tags, unknown tags, stray signs.
    """
    page = Page([Element("html", -1, 0)])
    elements, stack, text = page.elements, [0], []
    in_link, hidden, hidden_depth, position = 0, "", 0, 0
    inside: list[str] = []  # block elements opened in the hidden element

    def end_block() -> None:
        if text:
            joined = " ".join(unescape("".join(t for t, _ in text)).split())
            if joined:
                owner = elements[stack[-1]]
                owner.characters += len(joined)
                owner.linked += min(len(joined), sum(len(t) for t, linked in text if linked))
                page.blocks.append((stack[-1], joined))
            text.clear()

    def close(names: set[str] | frozenset[str], fences: set[str] | frozenset[str]) -> None:
        for place in range(len(stack) - 1, 0, -1):
            tag = elements[stack[place]].tag
            if tag in names:
                del stack[place:]
                return
            if tag in fences:
                return

    while position < len(html):
        found = _TAG.search(html, position)
        until = found.start() if found else len(html)
        if until > position and not hidden:
            text.append((html[position:until], in_link > 0))
        if not found:
            break
        position = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        opens = not ends and not found[3].endswith("/")
        if tag in _RAW:
            if opens:
                stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, position)
                position = stop.end() if stop else len(html)
            continue
        if hidden:
            if tag == hidden:
                if ends:
                    hidden_depth -= 1
                elif opens and tag not in ("button", "select"):  # these can't hold their own kind
                    hidden_depth += 1
                hidden = hidden if hidden_depth else ""
                continue
            if tag not in BLOCKS:
                continue
            if not ends:
                inside.append(tag)
                continue
            if tag in inside:
                while inside.pop() != tag:
                    pass
                continue
            if all(elements[i].tag != tag for i in stack):
                continue
            hidden = ""  # its end tag is missing: it ends with the block around it
        if tag in _SKIPPED:
            if opens:
                hidden, hidden_depth = tag, 1
                inside.clear()
        elif tag == "a":
            in_link = 0 if ends else 1
        elif tag == "br":
            text.append((" ", False))
        elif tag in BLOCKS:
            end_block()
            if ends:
                close({tag}, set() if tag != "p" else _PARAGRAPH_FENCES)
                continue
            in_link = 0
            close({"p"}, _PARAGRAPH_FENCES)
            if tag in _ENDS:
                close(_ENDS[tag], _FENCES[tag])
            if tag in ("html", "hr"):
                continue
            attributes = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(found[3])} if found[3] else {}
            part = attributes.pop("data-part", "")
            parent = stack[-1]
            elements[parent].children += 1
            elements.append(Element(tag, parent, len(stack), tuple(_TOKEN.findall(" ".join(attributes.values()))), part))
            stack.append(len(elements) - 1)
    end_block()
    return page
