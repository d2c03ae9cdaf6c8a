"""Generate synthetic training pages with common layouts for the built-in main-text model.

Page sections are marked with semantic tags, class names, a mix of both or neither, so the model
also learns to classify them from their text and position.
"""

from itertools import batched
from random import Random

from viewmart.llm.filler import random_phrase, random_sentences, word
from viewmart.llm.page_blocks import CUE_WORDS

_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "side": "aside",
    "form": "form",
}
# Per page style: the probability that a section gets a semantic tag and, failing that, the
# probability that it gets a descriptive class name.
_STYLES = ((1, 1), (1, 0.5), (0, 1), (0.5, 0.7), (0, 0), (0, 0))
_SUBHEADINGS = ("h2", "h3", "h4")


def generate_labelled_pages(count: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """Generate HTML pages, each paired with the texts of its article blocks."""
    random = Random(seed)
    return [_PageBuilder(random).build() for _ in range(count)]


class _PageBuilder:
    def __init__(self, random: Random):
        self._random, self._main = random, []
        self._semantic, self._named = random.choice(_STYLES)
        self._is_flat = not self._named and self._chance(0.25)

    def build(self) -> tuple[str, list[str]]:
        content = self._article() if self._chance(0.95) else ""
        if content:
            content = (
                self._some(0.1, "menu", "advert")
                + content
                + self._some(0.25, "side", "comment")
            )
            content += self._teasers() if self._chance(0.15) else ""
        else:
            self._named = 1
        columns = [
            self._part("main", content) if self._chance(0.5) else content,
            self._some(0.5, "side"),
        ]
        self._random.shuffle(columns)
        top = self._some(0.6, "notice", "header", "menu", "advert")
        bottom = self._some(0.2, "advert", "form", "notice") + self._some(0.9, "footer")
        if self._chance(0.12):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            body = top + "".join(columns) + bottom
        if content and self._chance(0.4):
            wrappers = [
                "div",
                "div",
                'div id="content"',
                "form",
                'div class="sidebar-layout"',
            ]
            wrapper = self._random.choice(wrappers)
            body = f"<{wrapper}>{body}</{wrapper.split()[0]}>"
        return (
            f"<html><body>{body}</body></html>" if self._chance(0.8) else body
        ), self._main

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _part(self, cue: str, content: str, is_named: bool = False) -> str:
        if cue in _TAGS and self._chance(self._semantic):
            return f"<{_TAGS[cue]}>{content}</{_TAGS[cue]}>"
        tag = self._random.choice(("div", "div", "div", "section"))
        if is_named or self._chance(self._named):
            class_name = self._random.choice(CUE_WORDS[cue].split())
        elif self._is_flat and cue in ("menu", "article", "footer"):
            return content
        else:
            class_name = self._random.choice(
                (f"x{self._random.randrange(999)}",) * 3 + ("",)
            )
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if class_name
            else f"<div>{content}</div>"
        )

    def _some(self, probability: float, *cues: str, is_named: bool = False) -> str:
        sampled_cues = (cue for cue in cues if self._chance(probability))
        return "".join(
            self._part(cue, self._boilerplate(cue), is_named) for cue in sampled_cues
        )

    def _heading(self, text: str) -> str:
        tag = self._random.choice(_SUBHEADINGS)
        return f"<{tag}>{text}</{tag}>"

    def _links(self, max_words: int) -> str:
        count = self._random.randint(2, 7)
        links = [
            f'<a href="/">{random_phrase(self._random, 1, max_words)}</a>'
            for _ in range(count)
        ]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _boilerplate(self, cue: str) -> str:
        random = self._random
        prose = random_sentences(random, random.choice((1, 3)))
        title = random_phrase(random, 1, 3)
        if cue == "comment":
            heading = random.choice(("Comments", "3 replies", "Leave a comment", title))
            heading_html = self._heading(heading)
            return heading_html + "".join(
                self._comment() for _ in range(random.randint(1, 6))
            )
        variants_by_cue = {
            "menu": [self._links(2)],
            "header": [
                f"<h1>{title}</h1>",
                f"<h1>{title}</h1><p>{prose}</p>",
                title + self._links(2),
            ],
            "footer": [
                f"&copy; {title} {prose}",
                f"<p>&copy; {title}</p>",
                f'<p>&copy; {title} <a href="/">{random_phrase(random, 1, 2)}</a></p>',
                f"<div>{random_sentences(random, 1)}</div>",
                f"<p>{prose}</p>{self._links(2)}",
            ],
            "side": [
                self._heading(title) + body
                for body in (self._links(8), f"<p>{prose}</p>")
            ],
            "notice": [
                f'We use cookies. {prose} <a href="/">{title}</a>',
                f"<p>{prose}</p>",
            ],
            "advert": [
                prose,
                f"<p>{prose}</p>",
                f'<a href="/">{prose}</a>',
                f"Sponsored: {title}",
            ],
            "form": [
                f"<label>{title}</label><input>",
                f"<p>Subscribe. {prose}</p><input>",
            ],
            "extra": [f"Share: {self._links(1)}", f"By {title}"],
        }
        return random.choice(variants_by_cue[cue])

    def _teasers(self) -> str:
        tag = "article" if self._chance(self._semantic) else "div"
        cards = ""
        for _ in range(self._random.randint(2, 4)):
            title = random_phrase(self._random, 2, 8)
            summary = random_sentences(self._random, 2)
            cards += f'<{tag}><h3><a href="/">{title}</a></h3><p>{summary}</p></{tag}>'
        return f"<section>{self._heading(random_phrase(self._random, 1, 3))}{cards}</section>"

    def _comment(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        author = self._random.choice((f"<b>{word(self._random)} says:</b>", ""))
        text = f"<p>{random_sentences(self._random, 5)}</p>"
        text = (
            f'<div class="content">{text}</div>'
            if self._chance(0.2 * self._named)
            else text
        )
        return f"<{tag}>{author}{text}</{tag}>"

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        words = text.split()
        if tag in ("h1", "h2") and self._chance(0.15):
            text = f'<a href="/">{text}</a>'
        elif tag in ("p", "li") and len(words) > 2 and self._chance(0.25):
            link_end = self._random.randint(1, min(len(words) - 1, 8))
            text = f'<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}'
        return f"<{tag}>{text}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        random, draw = self._random, self._random.random()
        if draw < 0.1:
            return self._kept(random.choice(_SUBHEADINGS), random_phrase(random, 1, 6))
        if draw < 0.2:
            list_tag, item_tag = random.choice(
                (("ul", "li"), ("ol", "li"), ("table", "td"), ("dl", "dd"))
            )
            items = (
                self._kept(item_tag, random_phrase(random, 1, 9))
                for _ in range(random.randint(2, 5))
            )
            return f"<{list_tag}>{''.join(items)}</{list_tag}>"
        if draw < 0.23:
            return f"<figure><img>{self._kept('figcaption', random_sentences(random, 1))}</figure>"
        tag = (
            random.choice(("blockquote", "pre", "li")) if draw < 0.3 else paragraph_tag
        )
        boilerplate = random.choice(
            (" All rights reserved.", " Share it.")
        ) * self._chance(0.05)
        return self._kept(
            tag, random_sentences(random, random.choice((1, 3, 8))) + boilerplate
        )

    def _article(self) -> str:
        random = self._random
        heading_tag = random.choice(("h1",) * 6 + ("h2", "div"))
        headline = (
            self._kept(heading_tag, random_phrase(random, 1, 10))
            if self._chance(0.9)
            else ""
        )
        paragraph_tag = "p" if self._chance(0.8) else "div"
        passages = [
            self._passage(paragraph_tag)
            + self._some(
                0.025, "advert", "side", "form", "notice", "menu", is_named=True
            )
            for _ in range(random.choice((1, 2, 4, 8, 12)))
        ]
        if self._chance(0.3):
            template = random.choice(
                ("<section>{}</section>", '<div class="y">{}</div>')
            )
            groups = batched(passages, random.choice((1, 2, 4)))
            passages = [template.format("".join(group)) for group in groups]
        text = (
            f"<div>{''.join(passages)}</div>"
            if self._chance(0.3)
            else "".join(passages)
        )
        text += self._some(0.15, "extra", "footer", "comment", is_named=True)
        if self._chance(0.25 * self._named):
            return self._part(
                "article", self._part("header", headline, True) + text, True
            )
        return (
            self._part("article", headline + text)
            if self._chance(0.85)
            else headline + text
        )
