"""Parse possibly malformed HTML into leaf text blocks with their tag paths."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_
from typing import NamedTuple

# Tag, class, id and role keywords that indicate the purpose of a page region.
CUES = {
    "article": "article post entry story",
    "main": "main content",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination toolbar",
    "header": "header masthead banner topbar logo",
    "footer": "footer contentinfo copyright legal",
    "sidebar": "aside sidebar complementary widget related share social",
    "notice": "notice cookie cookies consent alert dialog modal popup",
    "advert": "ad ads advert advertisement sponsor sponsored promo",
    "form": "form button select label search login newsletter subscribe",
    "comments": "comment comments reply replies discussion",
}
CONTENT_KINDS = ("article", "main")
# Generic layout words that are ignored when matching cues in a name.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box column container inner item left links list outer page panel "
    "primary right section site slot text top wrap wrapper".split()
)

# An element's marks are a bitmask with one bit per cue kind and match type: tag or role, then
# whole name, then partial name, such as "binary-search" or "has-sidebar".
_AS_TAG, _AS_NAME, _AS_PART, MARK_BITS = (len(CUES) * i for i in range(4))
_TAG_GROUPS = (
    "p, h1, h2 h3 h4 h5 h6, li ul ol, td th tr, div, section, pre blockquote".split(
        ", "
    )
)
# A tag path is packed by distance from the leaf: the marks of the nearest marked element, the second
# nearest and all the rest combined, followed by the tag groups of the leaf's element and its parent.
PATH_MARKS = 3
PATH_BITS = PATH_MARKS * MARK_BITS + 2 * len(_TAG_GROUPS)

_CUE_BITS = {
    word: 1 << i for i, words in enumerate(CUES.values()) for word in words.split()
}
_TAG_BITS = {
    name: 1 << i for i, names in enumerate(_TAG_GROUPS) for name in names.split()
}
_BLOCK_LEVEL = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label "
    "legend li main menu nav ol option p pre search section select summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Matches non-rendered markup, other declarations and tags. End of input terminates any of them.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |[!?][^>]*+>?
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


class Block(NamedTuple):
    """A leaf text block with its tag path and link density.

    A leaf is all the text between block-level tags, unless an inline element with a boilerplate
    name splits it. The resulting parts share a ``number`` and have ``is_part`` set. ``raw`` is the
    text with its original whitespace.
    """

    text: str
    path: int
    depth: int
    linked: float
    is_part: bool
    number: int
    raw: str


def _compute_marks(tag: str, attributes: str) -> int:
    marks = _CUE_BITS.get(tag, 0) << _AS_TAG
    if attributes and tag not in ("html", "body"):
        for attribute, names in _NAMING_ATTRIBUTE.findall(attributes):
            for name in names.split():
                words = {
                    word.lower() for word in _NAME_WORD.findall(name)
                } - LAYOUT_WORDS
                cue_bits = {_CUE_BITS.get(word, 0) for word in words}
                full_match_shift = _AS_TAG if attribute.lower() == "role" else _AS_NAME
                marks |= reduce(or_, cue_bits, 0) << (
                    full_match_shift if len(cue_bits) == 1 else _AS_PART
                )
    return marks


def _has_boilerplate_name(marks: int) -> bool:
    return (marks >> _AS_NAME) % (1 << len(CUES)) >> len(CONTENT_KINDS) > 0


def _collapse_whitespace(text: str) -> str:
    return b" ".join(text.encode().split()).decode()


def _unescape_html(text: str) -> str:
    # Truncate long numeric references to avoid Python's int parsing limit; eight digits are still out of range.
    return html.unescape(_LONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text


class _Element(NamedTuple):
    name: str
    marks_by_distance: tuple[int, int, int]
    tags: int


class _OpenElements:
    """Stack of open elements, with browser-style handling of missing or mismatched end tags."""

    def __init__(self):
        self._stack = [_Element("", (0, 0, 0), 0)]
        self._counts = Counter()

    def open(self, name: str, marks: int) -> None:
        while name in _BLOCK_LEVEL and (
            self._stack[-1].name == "p"
            or self._stack[-1].name == name in _CLOSED_BY_SIBLING
        ):
            self._pop()
        if name not in _VOID_TAGS:
            _, (nearest, second, outer), tags = parent = self._stack[-1]
            path_marks = (
                (marks, nearest, second | outer) if marks else parent.marks_by_distance
            )
            tags = tags % (1 << len(_TAG_GROUPS)) << len(_TAG_GROUPS) | _TAG_BITS.get(
                name, 0
            )
            self._stack.append(_Element(name, path_marks, tags))
            self._counts[name] += 1

    def close(self, name: str) -> None:
        while self._counts[name] and self._pop() != name:
            pass

    def path_and_depth(self) -> tuple[int, int]:
        _, (nearest, second, outer), tags = self._stack[-1]
        path = (
            (tags << MARK_BITS | outer) << MARK_BITS | second
        ) << MARK_BITS | nearest
        return path, len(self._stack)

    def _pop(self) -> str:
        name = self._stack.pop().name
        self._counts[name] -= 1
        return name


class _LeafCollector:
    """Collects the text between a page's tags into ``blocks``."""

    def __init__(self):
        self.blocks = []
        self._around = _OpenElements()
        self._number = 0
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._is_divided = False
        # Tag name of the inline element splitting the current block, and that tag's nesting depth.
        self._inline, self._inline_depth = None, 0

    def text(self, text: str) -> None:
        self._pieces.append(text)
        self._linked += self._in_link * len(text)

    def block_tag(self, name: str, is_closing: bool, attributes: str) -> None:
        self._in_link &= not self._end_leaf()
        self._around.close(self._inline)
        self._pieces, self._linked, self._is_divided, self._inline = [], 0, False, None
        self._number += 1
        if is_closing:
            self._around.close(name)
        else:
            self._around.open(name, _compute_marks(name, attributes))

    def inline_tag(self, name: str, is_closing: bool, attributes: str) -> None:
        if name == "br":
            self._pieces.append(" ")
        elif name == self._inline:
            self._inline_depth += -1 if is_closing else 1
            if not self._inline_depth:
                self._end_leaf()
                self._around.close(name)
                self._inline = None
        elif not (
            self._inline or is_closing or name in _VOID_TAGS or attributes.endswith("/")
        ):
            if _has_boilerplate_name(marks := _compute_marks(name, attributes)):
                self._is_divided, self._inline, self._inline_depth = True, name, 1
                self._end_leaf()
                self._around.open(name, marks)
        if name == "a":
            self._in_link = not is_closing

    def _end_leaf(self) -> bool:
        """Flush the buffered text to a leaf unless it is blank. Return whether a leaf was added."""
        if not (raw := "".join(self._pieces)).strip():
            return False
        fields = self._linked / len(raw), self._is_divided, self._number, raw
        self.blocks.append(
            Block(_collapse_whitespace(raw), *self._around.path_and_depth(), *fields)
        )
        self._pieces, self._linked = [], 0
        return True


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the non-blank blocks of ``page``, with entities decoded and whitespace collapsed."""
    collector = _LeafCollector()
    # Each text is followed by the next markup's four capture groups; a final end tag closes the page.
    parts = iter([*_MARKUP.split(page), None, "/", "html", ""])
    for text, _, closing, name, attributes in zip(*[parts] * 5):
        if text:
            collector.text(_unescape_html(text))
        if name is not None:
            # Custom elements, whose names contain a hyphen, are almost always block-level.
            is_block = (name := name.lower()) in _BLOCK_LEVEL or "-" in name
            (collector.block_tag if is_block else collector.inline_tag)(
                name, bool(closing), attributes
            )
    return collector.blocks


def join_block_text(blocks: Iterable[Block]) -> str:
    """Join leaf texts with blank lines, concatenating parts of the same block directly."""
    groups = groupby(blocks, attrgetter("number"))
    return "\n\n".join(
        _collapse_whitespace("".join(leaf.raw for leaf in leaves))
        for _, leaves in groups
    )
