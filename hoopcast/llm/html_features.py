"""Feature extraction for HTML tokens and elements, and the initial model weights.

Token features describe a token's tag, or the type, length and link density of its block. Element features come from the
tag and the words in its class, ID and role, and apply to every token inside the element. An element containing most of
the page's words is a `FRAME`, or a `WRAPPER` if it also contains the headline. These get extra features, because a form
or a name such as "sidebar" is a weaker boilerplate signal when it encloses the whole page.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import accumulate, filterfalse, groupby

from hoopcast.llm.html_tokens import (
    INLINE_TAGS,
    LINK_WORDS,
    WORDS,
    Element,
    Page,
    Token,
)

Features = tuple[tuple[str, float], ...]

PART, FRAME, WRAPPER = range(3)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {"blockquote", "br", "p", "pre"}
# Tags and keywords that mark a page's article.
ARTICLE_TAGS = ("article", "main")
ARTICLE_WORDS = frozenset("article body content entry main post story".split())
# Words that carry no signal in a compound name, such as "bar" in "cookie-bar".
NAME_STOPWORDS = frozenset(
    "area articles bar block bottom box button buttons container icons inner item left link links list page panel "
    "posts primary right secondary section site slot stories thread top unit wrap wrapper".split()
)
# Words indicating that a name describes something other than the element, as in "has-sidebar" or "tag-cookies".
QUALIFIERS = frozenset(
    "and category closed disabled enabled has no open tag with without".split()
)

_ADVERT_WORDS = "ad ads advert adverts advertisement consent cookie gdpr newsletter promo sponsor sponsored"
_COMMENT_WORDS = "comment comments disqus replies"
_BOILERPLATE_WORDS = (
    "advertising alert breadcrumb breadcrumbs complementary contentinfo cookies copyright dialog foot footer modal "
    "notice pagination popup related share sharing social subscribe"
)
_LAYOUT_WORDS = (
    "banner masthead menu nav navbar navigation sidebar toolbar topbar widget"
)
_BOILERPLATE_TAGS = "aside button dialog footer form menu nav select svg template"


def _prefixed_weights(
    prefix: str, names: str | frozenset[str] | tuple[str, ...], weight: float
) -> dict[str, float]:
    return {
        f"{prefix}{name}": weight
        for name in (names.split() if isinstance(names, str) else names)
    }


def _tag_pair_weights(tags: str | frozenset[str], weight: float) -> dict[str, float]:
    return _prefixed_weights("tag ", tags, weight) | _prefixed_weights(
        "tag /", tags, weight
    )


# Prior weights for the log-odds that a token is content. Unlisted features default to zero.
INITIAL_WEIGHTS = {
    **{"words": -1, "mostly links": -3.5, "ends a sentence": 0.5, "tags": -1},
    **{"in the bulk": 2, "beside the bulk": -1},
    **{
        f"length {bits}": weight
        for bits, weight in enumerate((-0.5, -0.5, -0.5, 0, 0.5, 1.5, 2.5))
    },
    **_prefixed_weights("in ", PROSE_TAGS, 2),
    "in h1": 13,
    **_tag_pair_weights(PROSE_TAGS | INLINE_TAGS, 5),
    **_tag_pair_weights("a dd dt li td th tr", 2),
    **_tag_pair_weights(_BOILERPLATE_TAGS, -2),
    **_tag_pair_weights("h1", 14),
    **_prefixed_weights("tag ", ARTICLE_TAGS, 14),
    **_prefixed_weights("tag /", ARTICLE_TAGS, -15),
    **_prefixed_weights("element ", ARTICLE_TAGS, 3),
    **_prefixed_weights("frame element ", ARTICLE_TAGS, 2),
    **_prefixed_weights("name ", ARTICLE_WORDS, 3),
    **_prefixed_weights("frame name ", ARTICLE_WORDS, 2),
    **_prefixed_weights("element ", _BOILERPLATE_TAGS, -12),
    **_prefixed_weights("name ", f"{_ADVERT_WORDS} {_COMMENT_WORDS}", -20),
    **_prefixed_weights("name ", f"{_BOILERPLATE_WORDS} {_LAYOUT_WORDS}", -12),
    **_prefixed_weights("frame name ", _LAYOUT_WORDS, 7),
    **_prefixed_weights("wrapper name ", f"{_LAYOUT_WORDS} header", 4),
    **{"element header": -4, "name header": -4, "element hidden": -20},
    **{"frame element form": 12, "frame element hidden": 17},
}


def token_features(page: Page, extents: list[int]) -> Iterator[tuple[str, ...]]:
    """Yield each token's feature names. The "bulk" is the main container: the page's innermost non-prose frame."""
    containers = (
        element
        for element, extent in zip(page.elements, extents)
        if extent != PART and _is_container(element)
    )
    main_container = max(containers, key=lambda element: element.start, default=None)
    token_index = 0
    for _, run in groupby(page.tokens, lambda token: token.breaks_block):
        block, text_features = list(run), None
        for token in block:
            if token.text:
                features = text_features = text_features or (
                    "words",
                    f"in {token.block}",
                    *_block_features(block),
                )
            else:
                features = "tags", f"tag {token.kind}"
            yield (
                (
                    *features,
                    (
                        "in the bulk"
                        if main_container.start <= token_index < main_container.stop
                        else "beside the bulk"
                    ),
                )
                if main_container
                else features
            )
            token_index += 1


def classify_extents(page: Page) -> list[int]:
    """Classify each element as a `PART`, `FRAME` or `WRAPPER` by its share of the page's non-link words.

    The largest marked article needs only a quarter of those words, or the headline, to be the innermost frame.
    """
    word_offsets = [
        0,
        *accumulate(token.count if token.kind == WORDS else 0 for token in page.tokens),
    ]
    headline_starts = [
        element.start for element in page.elements if element.tag == "h1"
    ]

    def word_share(element: Element) -> float:
        return (word_offsets[element.stop] - word_offsets[element.start]) / max(
            word_offsets[-1], 1
        )

    def has_headline(element: Element) -> bool:
        return bisect(headline_starts, element.start) < bisect(
            headline_starts, element.stop
        )

    article = max(filter(marks_article, page.elements), key=word_share, default=None)
    if (
        article
        and word_share(article) <= 0.5
        and (word_share(article) > 0.25 or has_headline(article))
    ):
        frame_flags = (
            element.start <= article.start and article.stop <= element.stop
            for element in page.elements
        )
    else:
        frame_flags = (word_share(element) > 0.5 for element in page.elements)
    return [
        (
            PART
            if not is_frame
            else (
                WRAPPER if has_headline(element) or word_share(element) > 0.9 else FRAME
            )
        )
        for element, is_frame in zip(page.elements, frame_flags)
    ]


def element_features(
    tag: str, names: tuple[str, ...], is_hidden: bool, extent: int
) -> Features:
    """Return (feature, value) pairs. Name features are halved on inline tags and omitted on headings, html and body."""
    features = {f"element {tag}": 1.0} if f"element {tag}" in INITIAL_WEIGHTS else {}
    if is_hidden:
        features["element hidden"] = 1.0
    if tag not in ("html", "body", *HEADINGS):
        for feature, value in (
            pair for name in names for pair in _name_features(name, extent)
        ):
            features[feature] = max(
                features.get(feature, 0), value / (1 + (tag in INLINE_TAGS))
            )
    prefixes = ("", "frame ", "wrapper ")[: extent + 1]
    return tuple(
        (prefix + name, value)
        for prefix in prefixes
        for name, value in features.items()
    )


def marks_article(element: Element) -> bool:
    return (
        element.tag in ARTICLE_TAGS
        or _is_container(element)
        and any(map(_is_article_name, element.names))
    )


def mask_article_markers(page: Page) -> Page:
    """Return a copy of the page with article tags replaced by `div` and article names removed."""
    return _mask_page(
        page, ARTICLE_TAGS, lambda names: tuple(filterfalse(_is_article_name, names))
    )


def mask_element_names(page: Page) -> Page:
    """Return a copy of the page with article, boilerplate and header tags replaced by `div` and all names removed."""
    return _mask_page(
        page, (*ARTICLE_TAGS, *_BOILERPLATE_TAGS.split(), "header"), lambda names: ()
    )


def _mask_page(
    page: Page,
    tags: tuple[str, ...],
    filter_names: Callable[[tuple[str, ...]], tuple[str, ...]],
) -> Page:
    tag_map = {slash + tag: f"{slash}div" for tag in tags for slash in ("", "/")}

    def mask_token(token: Token) -> Token:
        return replace(
            token,
            kind=tag_map.get(token.kind, token.kind),
            block=tag_map.get(token.block, token.block),
        )

    def mask_element(element: Element) -> Element:
        tag, block = (tag_map.get(name, name) for name in (element.tag, element.block))
        return replace(element, tag=tag, block=block, names=filter_names(element.names))

    tokens = [
        mask_token(token) if token.kind in tag_map or token.block in tag_map else token
        for token in page.tokens
    ]
    return Page(
        tokens,
        [
            (
                mask_element(element)
                if element.names or element.tag in tag_map
                else element
            )
            for element in page.elements
        ],
    )


def _is_container(element: Element) -> bool:
    return (
        element.tag == element.block
        and element.tag not in PROSE_TAGS
        and element.tag not in ("html", "body")
    )


def _block_features(block: list[Token]) -> Iterator[str]:
    n_words = sum(token.count for token in block)
    yield f"length {min(n_words.bit_length(), 6)}"
    if (
        4 * sum(token.count for token in block if token.kind == LINK_WORDS)
        >= 3 * n_words
    ):
        yield "mostly links"
    if (
        next((token.text.rstrip()[-1] for token in reversed(block) if token.count), " ")
        in ".!?。"
    ):
        yield "ends a sentence"


def _tokenize_name(name: str) -> set[str]:
    return {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    } - NAME_STOPWORDS


def _is_article_name(name: str) -> bool:
    return set() < _tokenize_name(name) <= ARTICLE_WORDS


def _name_features(name: str, extent: int) -> Iterator[tuple[str, float]]:
    """Yield features for the full name and, unless it contains a qualifier, for each of its words.

    Known words are down-weighted when mixed with unknown ones, and more heavily so on a frame or in an ID, since IDs
    are often section titles such as "related-work".
    """
    yield f"name {name.lower().removeprefix('#')}", 1.0
    words = _tokenize_name(name)
    if not words & QUALIFIERS:
        n_unknown = sum(f"name {word}" not in INITIAL_WEIGHTS for word in words)
        divisor = (1 + n_unknown) ** (
            2 if name.startswith("#") or extent != PART else 1
        )
        for feature in (f"name {word}" for word in sorted(words)):
            yield feature, 1 / (divisor if feature in INITIAL_WEIGHTS else len(words))
