"""Parse HTML into leaf text blocks, each annotated with context inherited from its ancestors."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML block-level elements, void elements (no end tag) and raw text elements (no nested markup).
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose text belongs to a UI control or is not rendered.
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dd", "dt"), {"dd", "dt"}
)
# Block-level elements used for text structure rather than page layout.
_TEXT_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table "
    "tbody tfoot th thead tr ul".split()
)

# Tag names and class/id/role keywords, grouped by the page section (cue) they indicate.
CUE_WORDS = {
    "article": "article articlebody entry post story prose",
    "main": "main content",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead banner hdr",
    "footer": "footer contentinfo copyright colophon legal foot ftr",
    "side": "aside sidebar complementary side rail widget related recommended popular trending",
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal overlay disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search",
    "comment": "comment comments commentlist reply replies respond responses discussion disqus",
    "extra": "share sharing social tags byline meta hidden",
}
_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
POSITIVE_CUES = {"article", "main"}

_LINK_SEPARATORS = " \t\r\n\xa0|·•›»>/-,"
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that stores its inherited state to avoid walking up the tree.

    `block` is the nearest block-level element, `container` is the nearest one used for page layout
    rather than text structure, and `outer` is its parent container. Each may be the element itself.
    """

    tag: str
    classes: str = ""
    ancestors: frozenset[str] = frozenset()
    cues: tuple[str, ...] = ()
    is_link: bool = False
    is_unread: bool = False
    block: "Element | None" = None
    container: "Element | None" = None
    outer: "Element | None" = None


class Block(NamedTuple):
    """Text between two block boundaries, with the element that contains its first word."""

    text: str
    link_share: float
    element: Element


class _BlockParser:
    """Collects text blocks using a stack of open elements. Tolerates truncated or misnested HTML."""

    def __init__(self) -> None:
        root = Element("html")
        root.block = root.container = root.outer = root
        self.blocks: list[Block] = []
        self._open = [root]
        self._depths = defaultdict(list)
        self._parts = []
        self._chars = [0, 0]
        self._holder = None

    def text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.is_unread:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._chars[element.is_link] += len(text.strip(_LINK_SEPARATORS))
            if self._holder is None and text.strip():
                self._holder = element
            elif (
                self._holder is not None
                and element.cues != self._holder.cues
                and text.strip()
            ):
                self._holder = element.block

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.flush()
            while (open_block := self._open[-1].block.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.end(open_block)
        elif tag == "br":
            self.text(" ")
        elif tag == "a":
            self.end("a")
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(_child(self._open[-1], tag, attributes))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.flush()
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or tag in _IGNORED_TAGS
                or self._open[depth].block is self._open[-1].block
            ):
                while len(self._open) > depth:
                    self._depths[self._open.pop().tag].pop()

    def flush(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            plain_chars, link_chars = self._chars
            self.blocks.append(
                Block(text, link_chars / max(plain_chars + link_chars, 1), self._holder)
            )
        self._parts, self._chars, self._holder = [], [0, 0], None


def _child(parent: Element, tag: str, attributes: str) -> Element:
    classes, own_cues, is_hidden = (
        _parse_attributes if len(attributes) > 200 else _known
    )(tag, attributes)
    cues = (
        (*(cue for cue in parent.cues if cue not in own_cues), *own_cues)
        if own_cues
        else parent.cues
    )
    is_link = parent.is_link or tag == "a" and "href" in attributes.lower()
    is_ignored = parent.is_unread or is_hidden or tag in _IGNORED_TAGS
    child = Element(tag, classes, parent.ancestors, cues, is_link, is_ignored)
    child.block, child.container, child.outer = (
        parent.block,
        parent.container,
        parent.outer,
    )
    if tag in _BLOCK_TAGS:
        child.block, child.ancestors = child, parent.ancestors | {tag}
        if tag not in _TEXT_TAGS:
            child.container, child.outer = child, parent.container
    return child


def _parse_attributes(tag: str, attributes: str) -> tuple[str, tuple[str, ...], bool]:
    """Return an element's (classes, cues, is_hidden). Negative cues override positive ones."""
    if tag in ("html", "body"):
        return "", (), False
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    # Names such as has-sidebar or tag-cookies describe the page rather than the element.
    names = re.sub(r"\b(?:has|with|no|tag|category)-[\w-]+", "", names)
    words = [tag, *map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", names))]
    cues = {_CUE_BY_WORD[word] for word in words if word in _CUE_BY_WORD}
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    return (
        attr_values.get("class", ""),
        tuple(sorted(cues - POSITIVE_CUES or cues, reverse=True)),
        is_hidden,
    )


_known = lru_cache(1 << 14)(_parse_attributes)


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        parser.text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not markup[3].endswith("/"):
            end_tag_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, pos
            )
            pos = end_tag_match.start() if end_tag_match else len(html)
        elif tag:
            parser.start(tag, markup[3])
    parser.text(html[pos:])
    parser.flush()
    return parser.blocks
