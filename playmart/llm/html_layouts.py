"""Generate labelled synthetic training pages by rendering sampled text in random layouts.

A crawl's own markup only provides labels for layouts with unambiguous landmarks. These pages cover
the rest: misleadingly named wrappers, adverts and comments inside the article, unmarked prose outside
it, and pages without landmarks, where only links, lengths and order identify the article.
"""

import random
from collections.abc import Callable, Sequence

from playmart.llm.html_blocks import (
    CONTENT_KINDS,
    CUES,
    LAYOUT_WORDS,
    Block,
    extract_leaf_blocks,
)

_LANDMARK_TAGS = frozenset("article main nav header footer aside form dialog".split())
_BOILERPLATE_KINDS = [kind for kind in CUES if kind not in CONTENT_KINDS]
# Kinds whose cues are also common words and can therefore appear in article section names.
_COMMON_KINDS = ["menu", "header", "footer", "sidebar", "notice", "form"]
# Sentinel prefix for article text, stripped after parsing. Input words containing it are dropped.
_MARK = "\ue000"


class SyntheticPageGenerator:
    """Generates random labelled pages with text sampled from ``words``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = [
            word for word in words if "<" not in word and _MARK not in word
        ] or ["text"]
        self._random = random.Random(seed)

    def draw(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and whether each belongs to the article."""
        rng = self._random
        kinds = rng.choice(
            [["article"], ["article"], ["article", "main"], ["main"], []]
        )
        if not (length := rng.choice([0, 1, 1, 2, 2, 3, 3, 5, 8, 20])):
            kinds = []
        page = self._article(length, kinds[:1] == ["article"]) if length else ""
        if not kinds:
            page = self._maybe(self._wrapper, page)
        for kind in kinds:
            page = self._landmark(
                kind, page, rng.choice(["", "", self._misleading_name()])
            )
            page = (
                self._unmarked(0.15)
                + self._maybe(self._frame, page)
                + self._unmarked(0.4)
            )
        page = (
            self._some(self._boilerplate, 0, 3)
            + page
            + self._some(self._boilerplate, 0, 3)
        )
        if rng.random() < 0.3:
            page += self._wrapper(f"© {self._text(2, 12)}")
        page = self._maybe(self._frame if kinds else self._wrapper, page)
        blocks = extract_leaf_blocks(rng.choice(["", "<html><body>"]) + page)
        clean_blocks = [
            block._replace(text=block.text.replace(_MARK, "")) for block in blocks
        ]
        return clean_blocks, [_MARK in block.text for block in blocks]

    def _article(self, length: int, is_landmark: bool) -> str:
        rng = self._random
        level = self._random.choice("1112")
        title = f"<h{level}>{self._text(1, 12, _MARK)}</h{level}>"
        parts = [
            rng.choice(["", title, title, f"<header>{title}</header>" * is_landmark])
        ]
        for _ in range(length):
            part = self._prose(_MARK)
            random_value = rng.random()
            if random_value < 0.15:
                kinds = [kind for kind in _BOILERPLATE_KINDS if kind != "header"]
                part += self._marked_boilerplate(
                    rng.choice([*kinds, "advert", "comments"])
                )
            elif random_value < 0.27:
                heading = f"<h2>{self._text(1, 6, _MARK)}</h2>" * rng.choice([0, 1, 1])
                name = f"{self._name()}-{self._cue(rng.choice(_COMMON_KINDS))}"
                part = _render_element(
                    rng.choice(["section", "section", "div"]), name, heading + part
                )
            elif random_value < 0.35:
                tag = rng.choice(["ins", "span"])
                advert = _render_element(tag, self._cue("advert"), self._text(1, 50))
                paragraph = f"<p>{self._text(2, 60, _MARK)} {advert} {self._text(2, 60, _MARK)}</p>"
                part += rng.choice([advert, paragraph])
            elif random_value < 0.39:
                cue = self._cue(rng.choice(["form", "notice", "comments"]))
                phrase = _render_element("span", cue, self._text(1, 6, _MARK))
                part += f"<p>{self._text(2, 60, _MARK)} {phrase} {self._text(2, 60, _MARK)}</p>"
            parts.append(part)
        body = "".join(parts)
        is_wrapped = is_landmark and rng.random() < 0.3
        return _render_element("div", "entry-content", body) if is_wrapped else body

    def _text(self, min_words: int, max_words: int, prefix: str = "") -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        return prefix + " ".join(
            self._words[(start + i) % len(self._words)] for i in range(count)
        )

    def _some(
        self, make_part: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            make_part() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, wrap: Callable[[str], str], content: str) -> str:
        for _ in range(self._random.choice([0, 0, 1, 1, 2])):
            content = wrap(content)
        return content

    def _name(self) -> str:
        return "".join(self._random.choices("bcdfghklpqvwxz", k=5))

    def _cue(self, kind: str) -> str:
        cues = CUES[kind].split()
        return self._random.choice([cues[0], self._random.choice(cues)])

    def _misleading_name(self) -> str:
        prefix = self._random.choice([self._name(), self._name(), self._cue("main")])
        return f"{prefix}-{self._cue(self._random.choice(_BOILERPLATE_KINDS))}"

    def _wrapper(self, content: str) -> str:
        plain = _render_element(
            self._random.choice(["div", "div", "section"]), self._name(), content
        )
        return self._random.choice(
            [plain, plain, plain, f"<table><tr><td>{content}</table>"]
        )

    def _frame(self, content: str) -> str:
        """Wrap article content in an element whose tag or class may falsely suggest boilerplate."""
        misnamed = _render_element("div", self._misleading_name(), content)
        form = _render_element(
            "form", self._random.choice(["", f"{self._name()}Form"]), content
        )
        return self._random.choice([self._wrapper(content), misnamed, misnamed, form])

    def _landmark(self, kind: str, content: str, extra_classes: str = "") -> str:
        rng, cue = self._random, self._cue(kind)
        name = rng.choice([cue, f"{cue}-{rng.choice(sorted(LAYOUT_WORDS))}"])
        if cue in _LANDMARK_TAGS and rng.random() < 0.85:
            return _render_element(
                cue, f"{rng.choice(['', name])} {extra_classes}", content
            )
        tag = rng.choice(["div", "div", "section", "td"])
        element = _render_element(tag, f"{name} {extra_classes}", content)
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def _prose(self, prefix: str = "") -> str:
        def sample_text(min_words: int, max_words: int) -> str:
            return self._text(min_words, max_words, prefix)

        rng = self._random
        if rng.random() < 0.55:
            return f"<p>{sample_text(1, 200) if rng.random() < 0.4 else sample_text(15, 200)}</p>"
        builders = [
            lambda: _render_element(f"h{rng.choice('234')}", "", sample_text(1, 9)),
            lambda: f"<p>{sample_text(5, 40)} <a>{sample_text(1, 4)}</a> {sample_text(5, 40)}</p>",
            lambda: _render_element(
                rng.choice(["ul", "ol"]),
                "",
                f"<li>{sample_text(1, 25)}<li>{sample_text(1, 25)}",
            ),
            lambda: f"<table><tr><td>{sample_text(1, 5)}<td>{sample_text(1, 5)}</table>",
            lambda: _render_element(
                rng.choice(["blockquote", "pre", "figcaption"]), "", sample_text(3, 80)
            ),
            lambda: f"<div>{sample_text(3, 120)}</div>",
            lambda: f"<hr>{sample_text(1, 100)}<hr>",
        ]
        return rng.choice(builders)()

    def _links(self) -> str:
        template = self._random.choice(["<li>{}", "<li>{}", "<div>{}</div>", " | {}"])
        links = self._some(lambda: template.format(f"<a>{self._text(1, 4)}</a>"), 1, 6)
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _unmarked(self, probability: float) -> str:
        """Optionally generate non-article prose, such as comments, identifiable only by position."""
        if self._random.random() >= probability:
            return ""
        return self._wrapper(
            self._some(lambda: self._maybe(self._wrapper, self._prose()), 1, 4)
        )

    def _marked_boilerplate(self, kind: str) -> str:
        rng = self._random
        prose = self._some(self._prose, 1, 3)
        heading = f"<h1>{self._text(1, 8)}</h1>"
        body = rng.choice(
            [self._links(), self._text(1, 60), heading, heading + prose, prose]
        )
        if kind in ("comments", "sidebar") and rng.random() < 0.5:
            body = rng.choice(["", self._prose()]) + self._landmark("article", body)
        if kind in ("comments", "advert") and rng.random() < 0.2:
            prefix = rng.choice([self._name(), self._cue("article")])
            return _render_element("div", f"{prefix}-{self._cue(kind)}", prose)
        return self._landmark(kind, rng.choice([body, body, self._wrapper(body)]))

    def _boilerplate(self) -> str:
        if self._random.random() < 0.25:
            return self._wrapper(self._links())
        return self._marked_boilerplate(self._random.choice(_BOILERPLATE_KINDS))


def _render_element(tag: str, classes: str, content: str) -> str:
    return f'<{tag} class="{classes}">{content}</{tag}>'
