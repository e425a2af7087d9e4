"""Synthetic training pages for the block classifier, used when no labelled pages are provided.

Pages are generated in many layouts, with semantic tags, descriptive class names or neither, so each
block's label is known. Articles and boilerplate share one vocabulary, so the model mostly learns
page structure, which is language-independent. Some notices, adverts and comments can be identified
only by their cue words, and some articles cover those same topics.
"""

import html
import random
from collections.abc import Callable, Sequence

from riskframe.llm.html_blocks import NAME_CUES, WORD_CUES, TextBlock, extract_blocks

LabelledPage = tuple[list[TextBlock], list[bool]]

# Unicode private-use character that marks article blocks. It is stripped after parsing.
_MARKER = "\ue000"
_TAGS_BY_ROLE = {"menu": "nav", "top": "header", "bottom": "footer", "side": "aside"}


def generate_synthetic_pages(
    words: Sequence[str], n_pages: int, seed: int = 0
) -> list[LabelledPage]:
    """Generate pages as (blocks, labels) pairs, where a label is True for article content."""
    vocabulary = [html.escape(word) for word in words if _MARKER not in word] or [
        "word"
    ]
    rng, pages = random.Random(seed), []
    for _ in range(n_pages):
        blocks = extract_blocks(_PageGenerator(rng, vocabulary).page())
        clean_blocks = [
            block._replace(text=block.text.replace(_MARKER, "")) for block in blocks
        ]
        pages.append((clean_blocks, [_MARKER in block.text for block in blocks]))
    return pages


class _PageGenerator:
    """Generates the HTML for one random page."""

    def __init__(self, rng: random.Random, words: Sequence[str]) -> None:
        self._random, self._words = rng, words
        self._tag_chance = rng.choice((0, 0.6, 1, 1))
        self._name_chance = rng.choice(
            (0.2, 0.9, 1) if self._tag_chance < 1 else (0, 1)
        )
        self._names_all = False
        self._longest = rng.choice((4, 15, 40, 80, 160))
        self._topic = rng.choice(list(WORD_CUES))
        self._topic_chance = rng.choice((0, 0, 0, 0.03, 0.03, 0.4))

    def page(self) -> str:
        head = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        if self._chance(0.05):
            return head + self._sidebar() + self._footer()
        if self._chance(0.08):
            return self._article() if self._chance(0.5) else self._body()
        article = self._article() + self._some(
            0.3, self._advert, self._comments, self._form
        )
        if self._tag_chance == 1:
            article += self._some(0.15, self._unmarked_thread)
        if self._chance(0.3):
            article = self._element("main", "content", article)
        body = (
            self._some(0.2, self._sidebar) + article + self._some(0.35, self._sidebar)
        )
        if self._chance(0.1):
            body = f"<table><tr><td>{body}</td></tr></table>"
        page = (
            head + body + self._some(0.85, self._footer) + self._some(0.2, self._notice)
        )
        return self._element(None, "content", page) if self._chance(0.1) else page

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _inserted(self, probability: float, *builders: Callable[[], str]) -> str:
        """Generate in-article boilerplate, forcing class names as only markup distinguishes it."""
        self._names_all = True
        boilerplate = self._some(probability, *builders)
        self._names_all = False
        return boilerplate

    def _several(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _text(self, max_words: int, tag: str = "", topic: str | None = None) -> str:
        words = self._random.choices(self._words, k=self._random.randint(1, max_words))
        if topic:
            n_cues = self._random.choice((1, 1, 2, 3))
            words[:n_cues] = self._random.choices(WORD_CUES[topic].split(), k=n_cues)
        text = " ".join(words)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def _element(self, tag: str | None, role: str, content: str) -> str:
        """Wrap content in the page's markup style. Roles with no tag usually get a cue class."""
        use_cue_class = self._names_all or self._chance(
            self._name_chance if tag else 0.93
        )
        class_name = (
            self._random.choice(NAME_CUES[role].split()) if use_cue_class else "box"
        )
        if not (tag and self._chance(self._tag_chance)):
            tag = self._random.choice(("div", "div", "div", "section"))
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _region(self, role: str, content: str) -> str:
        return self._element(_TAGS_BY_ROLE.get(role), role, content)

    def _worded(self, role: str, builder: Callable[[str | None], str]) -> str:
        """Generate a region that may use its role's cue words, making role markup optional."""
        if role not in WORD_CUES or self._chance(0.5):
            return self._region(role, builder(None))
        use_markup = self._names_all or self._chance(0.5)
        return (
            self._region(role, builder(role))
            if use_markup
            else f"<div>{builder(role)}</div>"
        )

    def _prose(self, max_words: int, topic: str | None = None) -> str:
        return self._text(max_words, self._random.choice(("", "p", "p", "div")), topic)

    def _links(self, max_words: int) -> str:
        template = self._random.choice(
            ("<li>{}</li>", "<li>{}</li>", "{} ", "<p>{}</p>")
        )
        return f"<ul>{self._several(7, lambda: template.format(self._text(max_words, 'a')))}</ul>"

    def _menu(self) -> str:
        return self._region(
            "menu", self._links(2) if self._chance(0.9) else self._prose(8)
        )

    def _header(self) -> str:
        title = self._text(8, self._random.choice(("h1", "h2", "div", "a", "p")))
        return self._region(
            "top", title + self._some(0.4, self._menu, lambda: self._prose(20))
        )

    def _footer(self) -> str:
        links = self._some(0.3, lambda: self._links(3))
        return self._worded("bottom", lambda topic: self._prose(30, topic) + links)

    def _sidebar(self) -> str:
        extras = self._some(0.5, lambda: self._text(4, "h3"), self._advert, self._form)
        content = (
            self._links(9)
            if self._chance(0.6)
            else self._several(3, lambda: self._prose(70))
        )
        return self._region("side", extras + content)

    def _notice(self) -> str:
        button = self._some(0.5, lambda: self._text(2, "button"))
        return self._worded("notice", lambda topic: self._prose(50, topic) + button)

    def _advert(self) -> str:
        role = self._random.choice(("advert", "advert", "advert", "signup", "hidden"))
        if self._chance(0.3):
            return self._region(role, self._text(12, "a"))
        return self._worded(role, lambda topic: self._prose(40, topic))

    def _form(self) -> str:
        fields = self._some(
            0.5, lambda: self._prose(25), lambda: self._text(4, "label")
        )
        return f"<form>{fields}<input>{self._text(2, 'button')}</form>"

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article", "blockquote"))

        def build_comment() -> str:
            author = self._some(0.5, lambda: self._text(3, "div"))
            return f"<{tag}>{author}{self._prose(self._longest)}</{tag}>"

        def build_thread(topic: str | None) -> str:
            heading = self._text(3, self._random.choice(("h2", "h3")), topic)
            return (heading if topic or self._chance(0.4) else "") + self._several(
                4, build_comment
            )

        return self._worded("comment", build_thread)

    def _unmarked_thread(self) -> str:
        """Generate comments identifiable only by their position outside the article element."""
        max_count = self._random.choice((3, 10, 80))
        return f"<div>{self._several(max_count, lambda: self._text(self._longest, 'p'))}</div>"

    def _article(self) -> str:
        title = (
            self._own(14, self._random.choice(("h1", "h1", "h2")))
            if self._chance(0.8)
            else ""
        )
        if self._tag_chance == 1 and self._chance(0.15):
            title = f"<header>{title}</header>"
        boilerplate = self._inserted(
            0.08, self._comments, self._footer, self._menu, self._form
        )
        return self._element("article", "content", title + self._body() + boilerplate)

    def _body(self) -> str:
        (max_passages,) = self._random.choices((1, 4, 10, 25, 150), (6, 6, 6, 6, 1))
        body = self._several(max_passages, self._passage)
        if self._chance(0.1):
            body += self._own(self._longest, "p") * self._random.randint(2, 40)
        return f"<section>{body}</section>" if self._chance(0.15) else body

    def _passage(self) -> str:
        other_tags = ("div", "div", "h2", "h2", "blockquote", "li", "td")
        tag = "p" if self._chance(0.75) else self._random.choice(other_tags)
        if tag in ("li", "td"):
            return f"<div>{self._several(4, lambda: self._own(12, tag))}</div>"
        boilerplate = self._inserted(
            0.025, self._advert, self._advert, self._sidebar, self._notice
        )
        return self._own(8 if tag == "h2" else self._longest, tag) + boilerplate

    def _own(self, max_words: int, tag: str) -> str:
        link = f" {self._text(3, 'a')}" if self._chance(0.15) else ""
        topic = self._topic if self._chance(self._topic_chance) else None
        text = f"{_MARKER}{self._text(max_words, topic=topic)}{link}"
        if self._chance(0.02):
            class_name = self._random.choice(("ad", "hidden"))
            trailing_text = self._some(0.5, lambda: _MARKER + self._text(max_words))
            text += f'<span class="{class_name}">{self._text(6)}</span>{trailing_text}'
        return f"<{tag}>{text}</{tag}>"
