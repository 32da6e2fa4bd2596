"""Synthetic HTML pages with ground-truth main text, generated by embedding an article in a random layout.

These pages train the content model when no hand-labelled pages are available. Layouts range from semantic markup to
class names to plain divs, and are deliberately adversarial: boilerplate can contain prose, appear inside the article
and be longer than it, while articles and their sections can share class names and ids with boilerplate.
"""

import html
import random
from collections.abc import Sequence

# Maps each boilerplate type to its semantic HTML tags and its common class names or ids.
BOILERPLATE = {
    "menu": (
        "nav nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pager pagination toolbar",
    ),
    "header": ("header", "header header masthead banner topbar branding"),
    "footer": ("footer", "footer footer foot copyright legal contentinfo colophon"),
    "sidebar": (
        "aside",
        "sidebar sidebar side aside widget complementary related recommended",
    ),
    "notice": (
        "dialog aside",
        "cookie cookies consent gdpr notice alert modal popup dialog disclaimer",
    ),
    "advert": (
        "aside",
        "ad ad ads advert adverts advertisement advertising promo sponsor sponsored",
    ),
    "form": ("form", "newsletter subscribe signup login search"),
    "sharing": ("aside", "share sharing social"),
    "comments": (
        "aside",
        "comments comments comment discussion disqus replies reply responses",
    ),
}
# Vocabulary for class names and ids: common article names, generic layout names, and article or section topics.
ARTICLE_NAMES = "article content entry main post story".split()
NEUTRAL_NAMES = "area bar block body bottom box col container inner left list page right row site text top wrapper".split()
TOPIC_WORDS = (
    "advertising alert background consent cookies copyright discussion effects history legal menu methods navigation "
    "notice recommended related responses results search share sharing side social sponsor work"
).split()

_BOILERPLATE_BEFORE = ["header", "menu", "notice", "advert", "form", "sidebar"]
_BOILERPLATE_WITHIN = [
    "advert",
    "advert",
    "notice",
    "form",
    "sharing",
    "sidebar",
    "menu",
    "comments",
    "comments",
    "footer",
]
_BOILERPLATE_AFTER = [
    "sharing",
    "comments",
    "sidebar",
    "advert",
    "form",
    "footer",
    "notice",
]


class _PageGenerator:
    """Generates one random page and records its article's text segments in ``main``."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._rng = words, rng
        self._semantic, self._named = rng.choice(
            [(1, 0.3), (1, 1), (0.5, 1), (0, 1), (0, 1), (0.3, 0.5), (0, 0)]
        )
        self.main: list[str] = []

    def _often(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _text(
        self,
        min_words: int,
        max_words: int,
        period_prob: float = 0.0,
        main: bool = False,
    ) -> str:
        start = self._rng.randrange(len(self._words))
        num_words = round(min_words * (max_words / min_words) ** self._rng.random())
        words = (
            self._words[(start + offset) % len(self._words)]
            for offset in range(num_words)
        )
        text = " ".join(
            word if period_prob else word.strip(".!?") or "x" for word in words
        ) + "." * self._often(period_prob)
        self.main += [text] * main
        return html.escape(text)

    def _name(self, word: str) -> str:
        affix = self._rng.choice(
            NEUTRAL_NAMES + ["main"] * 4 + (ARTICLE_NAMES if word != "header" else [])
        )
        name = self._rng.choice(
            [word, word, word, f"{affix}-{word}", f"{word}-{affix}", f"{affix} {word}"]
        )
        return f' {self._rng.choice(["class", "class", "id"])}="{name}"'

    def _box(self, inner_html: str) -> str:
        return f"<div{self._name(self._rng.choice(NEUTRAL_NAMES)) * self._often(0.4)}>{inner_html}</div>"

    def _links(self, main: bool = False) -> str:
        items = (
            f"<li><a href=x>{self._text(1, 5, main=main)}</a>"
            for _ in range(self._rng.randint(1, 5))
        )
        return self._rng.choice(["<ul>{}</ul>", "<div>{}</div>"]).format("".join(items))

    def _comment(self) -> str:
        author = f"<div>{self._text(1, 3)}</div>" * self._often(0.4)
        body = f"<p>{self._text(8, 90, 0.9)}</p>"
        if self._often(0.3 * self._named):
            body = f"<div{self._name(self._rng.choice(ARTICLE_NAMES))}>{body}</div>"
        return (
            f"<article>{author}{body}</article>"
            if self._often(0.4 * self._semantic)
            else self._box(author + body)
        )

    def _filling(self, kind: str, has_markup_hint: bool) -> str:
        heading = f"<h2>{self._text(1, 4)}</h2>" * self._often(0.5)
        if kind == "comments":
            comments = (
                (
                    self._comment()
                    if self._often(0.7)
                    else f"<p>{self._text(20, 90, 1)}</p>"
                )
                for _ in range(4)
            )
            return heading + "".join(list(comments)[: self._rng.randint(1, 4)])
        if kind == "header" and has_markup_hint and self._often(0.6):
            return f"<h1>{self._text(1, 4)}</h1>" + self._rng.choice(
                ["", self._links(), f"<p>{self._text(3, 20, 1)}"]
            )
        if kind == "sidebar" and self._often(0.4 * self._semantic):
            return f"<article><h2><a href=x>{self._text(1, 8)}</a></h2><p>{self._text(10, 60, 1)}</article>"
        if self._often(0.8 if kind == "menu" else 0.2):
            return self._links()
        if self._often(0.1):
            return f"<ul><li>{self._text(1, 8)}<li>{self._text(1, 8)}</ul>"
        text = self._text(
            1, 80 if has_markup_hint else 16, 0.7
        ) + f" <a href=x>{self._text(1, 3)}</a>" * self._often(0.2)
        return self._rng.choice(
            [text, text, f"<p>{text}</p>", f"{heading}<p>{text}</p>"][
                : 4 if has_markup_hint else 3
            ]
        )

    def _furniture(self, kind: str, within: bool = False) -> str:
        tags, names = BOILERPLATE[kind]
        is_semantic = self._often(
            self._semantic * (0.15 if tags == "aside" and kind != "sidebar" else 0.6)
        )
        tag = self._rng.choice(
            tags.split()
            if is_semantic
            else ["div", "div", "section" if self._semantic else "div"]
        )
        is_named = (
            self._often(0.3 * self._named)
            if is_semantic
            else within or self._often(self._named)
        )
        word = self._rng.choice(names.split())
        attr = self._name(word) * is_named
        if within and word in TOPIC_WORDS:
            attr = attr.replace(" id=", " class=")
        elif is_named and kind == "comments" and self._often(0.3):
            tag = self._rng.choice(["section", "div"])
            attr = " id=comments"
        return f"<{tag}{attr}>{self._filling(kind, is_semantic or is_named)}</{tag}>"

    def _paragraph(self) -> str:
        text = (
            self._text(1, 150, 0.85, main=True)
            if self._often(0.4)
            else self._text(20, 100, 0.95, main=True)
        )
        if self._often(0.25):
            tag = self._rng.choice(["span", "span", "ins", "em", "a"])
            random_value = self._rng.random()
            class_name = self._rng.choice(
                BOILERPLATE["advert"][1].split()
                if random_value < 0.4
                else NEUTRAL_NAMES
            )
            inline_text = self._text(1, 10, 0.3, main=random_value >= 0.4)
            text += f" <{tag}{' href=x' * (tag == 'a')} class={class_name}>{inline_text}</{tag}> {self._text(1, 30, 1, main=True)}"
        return self._rng.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "<pre>{}</pre>", "{}<hr>"]
        ).format(text)

    def _part(self) -> str:
        random_value = self._rng.random()
        if random_value < 0.2:
            anchor = "-".join(self._rng.sample(TOPIC_WORDS, self._rng.randint(1, 2)))
            heading_attr, section_attr = self._rng.choice(
                [("", ""), (f" id={anchor}", ""), *[("", f" id={anchor}")] * 3]
            )
            heading = (
                f"<h2{heading_attr}>{self._text(1, 6, main=True)}</h2>"
                if self._often(0.7)
                else ""
            )
            tag = self._rng.choice(["section", "section", "div"])
            inner_html = heading + "".join(
                self._paragraph() for _ in range(self._rng.randint(1, 3))
            )
            return (
                f"<{tag}{section_attr}>{inner_html}</{tag}>"
                if section_attr or self._often(0.5)
                else inner_html
            )
        if random_value < 0.3:
            start_tag, end_tag = self._rng.choice(
                [("<ul>", "</ul>"), ("<ol>", "</ol>"), ("<table><tr>", "</table>")]
            )
            item_tag = "<td>" if "table" in start_tag else "<li>"
            return (
                start_tag
                + "".join(
                    item_tag + self._text(1, 12, 0.2, True)
                    for _ in range(self._rng.randint(1, 4))
                )
                + end_tag
            )
        if random_value < 0.32:
            return f"<p><a href=x>{self._text(1, 8, main=True)}</a></p>"
        return self._paragraph()

    def _article(self) -> str:
        tag = (
            self._rng.choice(["article"] * 4 + ["main"])
            if self._often(self._semantic)
            else "div"
        )
        heading_tag = self._rng.choice(["h1"] * 7 + ["h2", "h2", ""])
        title = (
            f"<{heading_tag}>{self._text(1, 12, 0.2, main=True)}</{heading_tag}>"
            if heading_tag
            else ""
        )
        if title and self._often(0.3) and tag != "div":
            title = f"<header>{title}</header>"
        elif title and self._often(0.25 * self._named):
            wrapper_tag = self._rng.choice(["header", "div"])
            class_prefix = self._rng.choice(["article", "entry", "post", "story"])
            title = (
                f"<{wrapper_tag} class={class_prefix}-header>{title}</{wrapper_tag}>"
            )
        body = ""
        for _ in range(self._rng.choice([1, 1, 2, 3, 4, 6])):
            body += self._part()
            body += (
                self._furniture(self._rng.choice(_BOILERPLATE_WITHIN), within=True)
                if self._often(0.4 * self._named)
                else ""
            )
        if self._often(0.3):
            body = f"<div{self._name(self._rng.choice(ARTICLE_NAMES)) * self._often(self._named)}>{body}</div>"
        class_names = self._rng.choice(
            ARTICLE_NAMES
        ) + f" {self._rng.choice(TOPIC_WORDS)}" * self._often(0.2 * (tag != "div"))
        return f"<{tag}{f' class={class_names!r}' * self._often(0.7 * self._named)}>{title}{body}</{tag}>"

    def page(self) -> str:
        boilerplate_prob = self._rng.choice([0.05, 0.3, 0.5, 0.7])
        before, after = (
            [self._furniture(kind) for kind in kinds if self._often(boilerplate_prob)]
            for kinds in (_BOILERPLATE_BEFORE, _BOILERPLATE_AFTER)
        )
        content = self._article() if self._often(0.97) else ""
        for _ in range(self._rng.choice([0, 0, 1, 2])):
            siblings = [
                blocks.pop(index) if blocks and self._often(0.5) else ""
                for blocks, index in [(before, -1), (after, 0)]
            ]
            inner_html = content.join(siblings)
            can_wrap_in_main = "<article" in content and "<main" not in content
            content = (
                f"<main>{inner_html}</main>"
                if can_wrap_in_main and self._often(0.6)
                else self._box(inner_html)
            )
        parts = [*before, content, *after]
        page_html = (
            f"<table><tr><td>{'<tr><td>'.join(parts)}</table>"
            if self._often(0.1)
            else "".join(parts)
        )
        wrappers = ["{}"] * 16 + [
            "<form>{}</form>",
            "<div class=sidebar-layout>{}</div>",
        ] * bool(self.main)
        return self._rng.choice(wrappers).format(page_html)


def generate_page(words: Sequence[str], rng: random.Random) -> tuple[str, str]:
    """Generate a page from random spans of ``words`` and return its HTML and main text."""
    generator = _PageGenerator(words, rng)
    return generator.page(), " ".join(generator.main)
