"""Synthetic labelled pages for training a classifier when no labelled data is available.

Pages are generated by rule, with typical sections in a typical order and size, marked up with semantic HTML5 elements,
class names, or no hints at all. The classifier uses only counts and structure, so the words are placeholders.
"""

from __future__ import annotations

from random import Random

# Maps each page section to its HTML5 element and its equivalent class name.
_PARTS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ('div class="cookie-notice"', "cookie-notice"),
    "advert": ('div class="advert"', "advert"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ('section id="comments"', "comments"),
    "form": ("form", "newsletter"),
    "footer": ("footer", "footer"),
}
# Which sections have semantic markup: all (by element or by class), only the article, only the boilerplate, or none.
# A plain page contains only its article.
_STYLES = ("elements", "classes", "article", "furniture", "bare", "plain")


def example_pages(count: int = 420, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` pages as (HTML, main text) pairs."""
    rng = Random(seed)
    return [
        _PageGenerator(rng, _STYLES[i % len(_STYLES)]).compose() for i in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: Random, style: str) -> None:
        self.chance, self.style = rng, style
        self.main_words: list[str] = []

    def compose(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        if self.style == "plain":
            return self._article(), " ".join(self.main_words)
        comments = "".join(
            self._other("div", 1, 4) + self._other("p", 3, 50)
            for _ in range(self._between(1, 4))
        )
        before = [
            self._maybe(
                0.3, self._part("notice", self._other("p", 6, 25) + self._links(1, 2))
            ),
            self._maybe(
                0.7,
                self._part(
                    "header", self._other(self.chance.choice(["h1", "div"]), 1, 5)
                ),
            ),
            self._maybe(0.9, self._part("menu", self._links(3, 7))),
            self._maybe(0.4, self._advert()),
        ]
        after = [
            self._maybe(
                0.6,
                self._part(
                    "sidebar",
                    self._other("h3", 1, 3) + self._links(2, 5, 9) + self._advert(),
                ),
            ),
            # Omit comments from bare pages: without markup hints, no feature distinguishes them from article text.
            self._maybe(
                0.5 * (self.style != "bare"),
                self._part("comments", self._other("h3", 1, 3) + comments),
            ),
            self._maybe(0.3, self._part("form", self._other("p", 2, 9))),
            self._maybe(
                0.9,
                self._part(
                    "footer",
                    self._maybe(0.6, self._links(2, 4)) + self._other("p", 3, 16),
                ),
            ),
        ]
        article = self._part("article", self._article())
        return self._maybe(0.9, "".join(before)) + article + self._maybe(
            0.8, "".join(after)
        ), " ".join(self.main_words)

    def _article(self) -> str:
        has_boilerplate_hints = self.style in ("elements", "classes", "furniture")
        title = self._main("h1", 1, 14) if self.chance.random() < 0.7 else ""
        if has_boilerplate_hints and self.chance.random() < 0.4:
            title = self._part("header", title + self._other("p", 2, 8))
        body = [title]
        for _ in range(self.chance.choice([1, 1, 2, 3, 5, 7])):
            if self.chance.random() < 0.2:
                body.append(self._main(self.chance.choice(["h2", "h3"]), 1, 8))
            body.append(
                self._main("p", 1, 14)
                if self.chance.random() < 0.25
                else self._main("p", 15, 140)
            )
            if self.chance.random() < 0.15:
                body.append(
                    f"<ul>{''.join(self._main('li', 1, 15) for _ in range(self._between(2, 4)))}</ul>"
                )
            body.append(self._maybe(0.15 * has_boilerplate_hints, self._advert()))
        body.append(self._maybe(0.3, self._links(2, 4)))
        body.append(
            self._maybe(
                0.3 * has_boilerplate_hints,
                self._part("comments", self._other("p", 3, 140)),
            )
        )
        return "".join(body)

    def _between(self, low: int, high: int) -> int:
        return self.chance.randint(low, high)

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self.chance.random() < probability else ""

    def _part(self, name: str, content: str) -> str:
        element, class_name = _PARTS[name]
        use_element = self.style in (
            "elements",
            "article" if name == "article" else "furniture",
        )
        start_tag = (
            element
            if use_element
            else f'div class="{class_name}"' if self.style == "classes" else "div"
        )
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = ["main"] * self._between(min_words, max_words)
        self.main_words += words
        n_link_words = (
            self._between(0, len(words) * 2 // 3)
            if tag == "p" and self.chance.random() < 0.3
            else 0
        )
        n_link_words = (
            len(words) if tag == "h1" and self.chance.random() < 0.1 else n_link_words
        )
        return f"<{tag}><a href='#'>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}</{tag}>"

    def _other(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{'other ' * self._between(min_words, max_words)}</{tag.split()[0]}>"

    def _advert(self) -> str:
        return self._part(
            "advert", self._other(self.chance.choice(["span", "a href='#'"]), 1, 14)
        )

    def _links(self, min_links: int, max_links: int, max_words: int = 2) -> str:
        links = [
            self._other("a href='#'", 1, max_words)
            for _ in range(self._between(min_links, max_links))
        ]
        if self.chance.random() < 0.3:
            return f"<div>{' '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
