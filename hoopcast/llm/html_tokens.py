"""A lenient, linear-time HTML tokenizer that flattens a page into a sequence of words and tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

WORDS, LINK_WORDS = "#words", "#link"

# Inline tags do not end a block, and void tags have no closing tag.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Estimated UTF-8 bytes per word (about three characters) for languages written without spaces.
_UNSPACED_WORD_BYTES = 9
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"""|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?"
    r"|(?P<text><?[^<]++|<)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True)
class Token:
    """A tag such as `p` or `/p`, or a text run of `count` words with the tag of its enclosing `block`."""

    kind: str
    position: int
    breaks_block: bool = False
    count: int = 0
    text: str = ""
    block: str = ""


@dataclass(slots=True)
class Element:
    """An HTML element whose tags enclose the tokens in `[start, stop)`. `names` holds its classes, role and #ID."""

    tag: str
    block: str
    names: tuple[str, ...]
    is_hidden: bool
    start: int
    stop: int = -1


class Page(NamedTuple):
    tokens: list[Token]
    elements: list[Element]


def tokenize(markup: str) -> Page:
    """Parse HTML into tokens and elements, skipping scripts, styles and comments."""
    tokens: list[Token] = []
    elements: list[Element] = []
    stack = [Element("", "body", (), False, 0)]
    depth: Counter[str] = Counter()

    def close_element(tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while depth[tag]:
            element = stack.pop()
            element.stop = len(tokens)
            depth[element.tag] -= 1
            if element.tag == tag:
                return

    def open_element(tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            close_element("p")
        if tag == "a" or tag in ("li", "td", "tr") and stack[-1].tag == tag:
            close_element(tag)
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        # Ignore names inside code blocks, where classes are only used for syntax highlighting.
        names = () if depth["pre"] or depth["code"] else names
        stack.append(
            Element(
                tag,
                stack[-1].block if tag in INLINE_TAGS else tag,
                names,
                is_hidden,
                len(tokens) + 1,
            )
        )
        elements.append(stack[-1])
        depth[tag] += 1

    for match in _MARKUP_PATTERN.finditer(markup):
        _, closing, tag, attributes, text = match.groups()
        if text:
            kind = LINK_WORDS if depth["a"] else WORDS
            tokens.append(
                Token(
                    kind,
                    match.start(),
                    False,
                    _count_words(text),
                    text,
                    stack[-1].block,
                )
            )
        elif tag:
            tag = tag.lower()
            if closing:
                close_element(tag)
            elif tag not in VOID_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                open_element(tag, attributes)
            tokens.append(Token(closing + tag, match.start(), tag not in INLINE_TAGS))
    while len(stack) > 1:
        close_element(stack[-1].tag)
    return Page(tokens, elements)


def _count_words(text: str) -> int:
    words = text.split()
    return (
        len(words)
        if text.isascii()
        else max(len(words), len("".join(words).encode()) // _UNSPACED_WORD_BYTES)
    )


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    ids = [f"#{name}" for name in values.get("id", "").split()]
    names = (
        *(
            name
            for key in ("class", "role", "itemprop")
            for name in values.get(key, "").split()
        ),
        *ids,
    )
    return names, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
