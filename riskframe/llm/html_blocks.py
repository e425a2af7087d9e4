"""Parse a web page into ordered text blocks, annotated with cues from their ancestor tags.

The parser is lenient and single-pass: unclosed elements are closed by their parent or next
sibling, unmatched end tags are ignored, and there is no depth or size limit. Scripts, styles,
titles and HTML comments are skipped. Inline tags do not split words, except for hidden or advert
spans, and line breaks become spaces.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Tag path cues, mapped to the tag names or the class, id and role keywords that trigger them.
TAG_CUES = {
    "article": "article",
    "main": "main",
    "section": "section",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset",
    "control": "button select option label legend textarea",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dt dd",
    "cell": "td th caption",
    "quote": "blockquote pre figcaption",
}
NAME_CUES = {
    "content": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination topnav",
    "top": "banner head header masthead topbar",
    "bottom": "colophon contentinfo copyright foot footer legal",
    "side": "aside complementary rail recommended related side sidebar widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "signup": "login newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion disqus replies reply responses",
    "hidden": "hidden",
}
CUES = (*TAG_CUES, *NAME_CUES)

# Common boilerplate keywords, grouped by the type of block they indicate.
WORD_CUES = {
    "bottom": "© copyright impressum imprint reserved",
    "notice": "consent cookie cookies datenschutz privacy",
    "advert": "advertisement anzeige publicidad publicité sponsored",
    "signup": "login newsletter subscribe unsubscribe",
    "comment": "comentarios comment commentaires comments kommentare replies reply",
}

_TAG_BITS, _NAME_BITS = (
    {
        word: 1 << CUES.index(cue)
        for cue, words in cues.items()
        for word in words.split()
    }
    for cues in (TAG_CUES, NAME_CUES)
)

_SEPARATE_BLOCK_MASK = _NAME_BITS["hidden"] | _NAME_BITS["advert"]

# Elements grouped by their HTML parsing behaviour.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed frame hr input link meta param track".split()
)
_PHRASING_TAGS = frozenset(("button", "label", "select", "span", "textarea"))
_PAGE_LEVEL_TAGS = frozenset(("html", "head", "body"))
_SKIPPED_TAGS_PATTERN = "script|style|title|noscript|template|iframe|svg"
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_SKIPPED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
            | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names like "has-sidebar" and "tag-social" describe an element's context or topic, not its role.
_MODIFIER_NAME_RE = re.compile(
    r"(?<![\w-])(?:category|has|no|overflow|tag|with|without)[-_][\w-]*+"
)
_OVERLONG_CHARREF_RE = re.compile(r"&#(?=\d{10})0*(\d{0,9})\d*")
_MAX_CACHED_LENGTH = 200


class TextBlock(NamedTuple):
    """A run of text between block-level tags.

    ``path`` is a bitmask of the ``CUES`` found on its ancestors. ``n_left`` is the number of the
    previous block's ancestors that were closed before this block.
    """

    text: str
    path: int
    link_share: float
    n_left: int


def extract_blocks(page: str) -> list[TextBlock]:
    """Return the non-empty text blocks, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    first_text, *parts = _MARKUP_RE.split(page.removeprefix("\ufeff"))
    parser.add_text(first_text)
    for slash, name, attributes, text in zip(
        *(parts[offset::5] for offset in range(1, 5))
    ):
        if name:
            parser.add_tag(name.lower(), attributes, is_end=bool(slash))
        if text:
            parser.add_text(text)
    parser.end_block()
    return _clear_page_form_cue(parser.blocks)


def _clear_page_form_cue(blocks: list[TextBlock]) -> list[TextBlock]:
    """Clear the form cue when a form wraps the entire page, since it then carries no signal."""
    form_mask = _TAG_BITS["form"]
    content_mask = cues_to_mask("article", "main", "content")
    if all(block.path & form_mask for block in blocks) and any(
        block.path & content_mask for block in blocks
    ):
        return [block._replace(path=block.path & ~form_mask) for block in blocks]
    return blocks


def cues_to_mask(*cues: str) -> int:
    """Return the bitmask for the given cues."""
    return sum(1 << CUES.index(cue) for cue in cues)


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._open = [""]
        self._paths = [0]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._in_link, self._n_linked = False, 0
        self._last_depth = self._least_depth = 1
        self._spans_apart: list[bool] = []

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHARREF_RE.sub(r"&#0\1", text) if "&#" in text else text
            )
        self._pieces.append(text)
        if self._in_link:
            self._n_linked += len(text)

    def add_tag(self, name: str, attributes: str, is_end: bool) -> None:
        if name == "a":
            self._in_link = not is_end
        elif name == "br":
            self._pieces.append(" ")
        elif name not in _INLINE_TAGS or (
            name == "span" and self._is_apart(attributes, is_end)
        ):
            self.end_block()
            if is_end:
                self._close(name)
            elif (
                name not in _VOID_TAGS
                and name not in _PAGE_LEVEL_TAGS
                and not attributes.endswith("/")
            ):
                self._enter(name, attributes)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._n_linked / len(text), 1)
            n_closed = self._last_depth - self._least_depth
            self.blocks.append(TextBlock(text, self._paths[-1], link_density, n_closed))
            self._last_depth = self._least_depth = len(self._open)
            self._in_link = False
        self._pieces, self._n_linked = [], 0

    def _is_apart(self, attributes: str, is_end: bool) -> bool:
        """Track span nesting and return whether this tag's span forms a separate block."""
        if is_end:
            return bool(self._spans_apart) and self._spans_apart.pop()
        self._spans_apart.append(
            bool(_get_name_bits(attributes) & _SEPARATE_BLOCK_MASK)
        )
        return self._spans_apart[-1]

    def _enter(self, name: str, attributes: str) -> None:
        tags_to_close = (
            () if name in _PHRASING_TAGS else ("p", *_IMPLIED_END_TAGS.get(name, ()))
        )
        while self._open[-1] in tags_to_close:
            self._close(self._open[-1])
        self._open.append(name)
        self._paths.append(
            self._paths[-1] | _TAG_BITS.get(name, 0) | _get_name_bits(attributes)
        )
        self._n_open[name] += 1

    def _close(self, name: str) -> None:
        closed = None
        while closed != name and self._n_open[name]:
            closed = self._open.pop()
            self._paths.pop()
            self._n_open[closed] -= 1
        self._least_depth = min(self._least_depth, len(self._open))


def _get_name_bits(attributes: str) -> int:
    is_cacheable = len(attributes) <= _MAX_CACHED_LENGTH
    return (
        _cached_name_bits(attributes) if is_cacheable else _parse_name_bits(attributes)
    )


def _parse_name_bits(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _NAME_WORD_RE.findall(_MODIFIER_NAME_RE.sub("", value)):
                bits |= _NAME_BITS.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            bits |= _NAME_BITS["hidden"]
    return bits


_cached_name_bits = lru_cache(maxsize=2**14)(_parse_name_bits)
