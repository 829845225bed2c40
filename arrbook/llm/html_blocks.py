"""Split an HTML page into a flat sequence of text blocks.

No DOM tree is built. A single lenient pass over the tags tracks the context of the open elements on a stack.
"""

import html
import re
import sys
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd dt figcaption li p pre".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "tr"},
}

# Keywords in class, id and role attributes that indicate adverts, other boilerplate and main content.
_ADVERT_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_HINTS = _ADVERT_HINTS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    dialog disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pagination popup related replies reply search share sidebar signup social subscribe toolbar widget""".split()
)
_CONTENT_HINTS = frozenset("article articlebody content entry main post story".split())
# A name such as "has-sidebar" describes the layout around the main content and does not indicate boilerplate.
_LAYOUT_HINTS = frozenset("category has layout no tag with without".split())
_REGION_RANKS = {"main": 2, "article": 3}
# A site header can also contain a headline, but rarely this many non-link words.
_MIN_ARTICLE_WORDS = 30

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Single-case or camelCase tokens with an optional numeric suffix. Skips generated names like "c3ad9" and "kAdXq".
_NAME_TOKEN_RE = re.compile(
    r"(?<![^\W_])(?:[A-Z]+|[A-Za-z][a-z]+(?:[A-Z][a-z]+)*)(?=\d*(?![^\W_]))"
)
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#(\d{9,})")


class Container:
    """An element that groups the blocks in the index range ``[first, stop)``.

    ``rank`` is how strongly its markup indicates main content. ``region`` is the nearest highest-ranked container
    among itself and its ancestors, or the page root if none is ranked.
    """

    def __init__(
        self, first: int = 0, rank: int = 0, parent: "Container | None" = None
    ) -> None:
        self.first = first
        self.stop = sys.maxsize
        self.rank = rank
        self.parent = parent
        self.region = (
            parent.region if parent and rank < max(parent.region.rank, 1) else self
        )


class Furniture:
    """An element marked as boilerplate, such as a menu or advert. ``outer`` is the enclosing boilerplate element.

    ``is_certain`` is true if it or an enclosing element has a boilerplate tag. An element detected only by
    attribute hints can be a false positive, which is flagged as ``misleading``.
    """

    def __init__(self, tag: str, outer: "Furniture | None") -> None:
        self.outer, self.misleading = outer, False
        self.is_certain = tag in _BOILERPLATE_TAGS or (
            outer is not None and outer.is_certain
        )


class Context(NamedTuple):
    """The parser state that text inherits from its enclosing elements."""

    container: Container
    furniture: Furniture | None = None
    form: bool = False
    unseen: bool = False
    link: bool = False
    prose: bool = False
    block_tag: str = ""


class Block(NamedTuple):
    """Text between two block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    link_density: float
    context: Context

    @property
    def is_furniture(self) -> bool:
        """Whether the block is inside boilerplate markup, such as a menu, advert or form."""
        boilerplate = self.context.furniture
        return self.context.form or (
            boilerplate is not None and not boilerplate.misleading
        )

    @property
    def words(self) -> int:
        """The number of words in the block."""
        return self.text.count(" ") + 1


def split_blocks(page: str) -> list[Block]:
    """Return a page's visible, non-empty blocks in order. Malformed or truncated markup is parsed best-effort."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_RE.search(page, position):
        parser.text(page[position : match.start()])
        closing_slash, tag, attributes = match.groups("")
        tag, position = tag.lower(), match.end()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_RES[tag].search(page, position).end()
            )
        elif tag:
            parser.open(tag, attributes)
    parser.text(page[position:])
    parser.end_block()
    _clear_false_boilerplate_hints(parser.blocks)
    return parser.blocks


def _clear_false_boilerplate_hints(blocks: list[Block]) -> None:
    """Unmark a boilerplate element that holds a headline and most of the text, e.g. one named "comments-open"."""
    title_wrappers = {
        block.context.furniture for block in blocks if block.context.block_tag == "h1"
    } - {None}
    title_wrappers |= {element.outer for element in title_wrappers} - {None}
    candidates = {element for element in title_wrappers if not element.is_certain}
    if not candidates:
        return
    non_link_words = Counter({None: _MIN_ARTICLE_WORDS})
    for block in blocks:
        if block.context.furniture is None or block.context.furniture in candidates:
            non_link_words[block.context.furniture] += block.words * (
                1 - block.link_density
            )
    wrapper = max(non_link_words, key=non_link_words.get)
    while wrapper:
        wrapper.misleading, wrapper = True, wrapper.outer


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._context = Context(Container())
        self._outer = []
        self._open = Counter()
        self._parts, self._link_parts = [], []

    def text(self, raw_text: str) -> None:
        if raw_text and not self._context.unseen:
            self._parts.append(
                _unescape_html(raw_text) if "&" in raw_text else raw_text
            )
            if self._context.link:
                self._link_parts.append(self._parts[-1])

    def open(self, tag: str, attributes: str) -> None:
        overrides, rank = _infer_element_context(tag, attributes)
        if tag not in _INLINE_TAGS or "furniture" in overrides:
            self.end_block()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        while "block_tag" in overrides and self._context.block_tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self.close(self._context.block_tag)
        self._outer.append((tag, self._context))
        self._open[tag] += 1
        container = self._context.container
        if rank or tag in _CONTAINER_TAGS:
            container = Container(len(self.blocks), rank, container)
        if overrides.get("furniture"):
            overrides = {
                **overrides,
                "furniture": Furniture(tag, self._context.furniture),
            }
        self._context = self._context._replace(container=container, **overrides)

    def close(self, tag: str) -> None:
        context, closed_tag = self._context, None
        while self._open[tag] and closed_tag != tag:
            if tag in _INLINE_TAGS and self._outer[-1][0] not in _INLINE_TAGS:
                # An unmatched or misnested inline end tag must not close a block-level element.
                context = context._replace(link=context.link and tag != "a")
                break
            closed_tag, context = self._outer.pop()
            self._open[closed_tag] -= 1
        if tag not in _INLINE_TAGS or context.furniture != self._context.furniture:
            self.end_block()
        container, self._context = self._context.container, context
        while container is not context.container:
            container.stop, container = len(self.blocks), container.parent

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_chars = len(" ".join("".join(self._link_parts).split()))
            self.blocks.append(Block(text, link_chars / len(text), self._context))
        self._parts, self._link_parts = [], []


def _unescape_html(raw_text: str) -> str:
    """Decode character references, truncating oversized numbers that are invalid and can exceed int's digit limit."""
    return html.unescape(
        _OVERSIZED_CHAR_REF_RE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
        )
    )


@lru_cache(maxsize=1024)
def _infer_element_context(tag: str, attributes: str) -> tuple[dict[str, object], int]:
    """Return the context fields that an element overrides for its descendants, and its main-content rank."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    overrides = {}
    hints = _extract_hints(tag, attr_values)
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attr_values
        or _HIDDEN_STYLE_RE.search(attr_values.get("style", ""))
    ):
        overrides["unseen"] = True
    if tag == "a":
        overrides["link"] = "href" in attr_values
    if tag in _BOILERPLATE_TAGS or hints & (
        _ADVERT_HINTS if tag in _INLINE_TAGS else _BOILERPLATE_HINTS
    ):
        overrides["furniture"] = True
    if tag in _INLINE_TAGS or tag in _HIDDEN_TAGS:
        return overrides, 0
    rank = _REGION_RANKS.get(
        tag, int(tag in _CONTAINER_TAGS and not hints.isdisjoint(_CONTENT_HINTS))
    )
    overrides["block_tag"] = tag
    if tag in _PROSE_TAGS:
        overrides["prose"] = True
    # Some frameworks wrap the whole page in a form, or in an element that is named after its sidebar.
    if tag == "form" or rank:
        overrides["form"] = tag == "form"
    if tag == "main":
        overrides["furniture"] = None
    return overrides, rank


def _extract_hints(tag: str, attr_values: dict[str, str]) -> set[str]:
    """Extract keywords from an element's attributes. Skip heading ids, which repeat the text (e.g. "related-work")."""
    if tag in ("html", "body", "main"):
        return set()
    hint_attrs = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    names = " ".join(attr_values.get(attribute, "") for attribute in hint_attrs).split()
    tokens = [
        _CAMEL_CASE_BOUNDARY_RE.sub(" ", " ".join(_NAME_TOKEN_RE.findall(name)))
        .lower()
        .split()
        for name in names
    ]
    return {
        word for words in tokens if _LAYOUT_HINTS.isdisjoint(words) for word in words
    }
