"""Generate synthetic labelled pages for the content extractor by filling random layouts with real text.

Crawled pages have no main-content labels; here the ground truth is known by construction. The article and the
boilerplate are sampled from the same text, and each has semantic tags, descriptive class names, both or neither,
so a model must learn all three signals: tags, class names and structure.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from worthcast.llm.dom import TOKEN_GROUPS


class _PageBuilder:
    """Builds one random page, collecting its main-content text blocks in `article`."""

    def __init__(self, words: Sequence[str], seed: int):
        self.words = words or ["text"]
        self.random = Random(seed)
        self.article = []
        self.tagged, self.named = self.random.choice(
            [(0.9, 0.3), (0.9, 0.9), (0.4, 1), (0, 1), (0, 1), (0, 0)]
        )

    def html(self) -> str:
        boilerplate = [self._links, self._notice, self._advert, self._form]
        density = self.random.choice([0.2, 0.6, 1, 1])
        middle = [
            self._main(),
            *self._some(0.5, self._comments),
            *self._some(0.3 * density, self._advert),
        ]
        middle.insert(
            self.random.choice([0, len(middle)]),
            "".join(self._some(0.6 * density, self._sidebar)),
        )
        top = self._some(0.8 * density, self._header, self._menu) + self._some(
            0.3 * density, *boilerplate
        )
        bottom = self._some(0.2 * density, *boilerplate) + self._some(
            density, self._footer
        )
        body = self._wrapped("".join([*top, self._wrapped("".join(middle)), *bottom]))
        if self._chance(0.15 * (self.named > 0.5)):
            # Some sites wrap the whole page in a form, or give it the class name of one of its components.
            misnamed = self._box(
                "div",
                self.random.choice(["aside", "navigation", "advert", "comments"]),
                body,
            )
            return self.random.choice([f"<form>{body}</form>", misnamed, misnamed])
        return body

    def _main(self) -> str:
        title = self._block("h1", 1, 12)
        parts = [
            f"<header>{title}</header>" if self._chance(0.15 * self.tagged) else title
        ]
        for _ in range(self._between(1, 3)):
            blocks = "".join(self._article_part() for _ in range(self._between(1, 14)))
            parts.append(
                f"<section>{blocks}</section>"
                if self._chance(0.2)
                else self._wrapped(blocks)
            )
        parts += self._some(
            0.25 * max(self.tagged, self.named), self._footer, self._links
        )
        parts += self._some(0.3 * self.named, self._comments)
        main = "".join(parts)
        for _ in range(
            self.random.choice([1, 1, 2] if self.tagged or self.named else [0, 1, 1])
        ):
            main = self._box("article", "content", main)
        return main

    def _article_part(self) -> str:
        items = range(self._between(2, 6))
        match self.random.randrange(20):
            case 0:
                return f"<ul>{''.join(self._block('li', 1, 25) for _ in items)}</ul>"
            case 1:
                rows = (
                    f"<tr>{self._block('td', 1, 5)}{self._block('td', 1, 15)}</tr>"
                    for _ in items
                )
                return f"<table>{''.join(rows)}</table>"
            case 2:
                return self._block("h2", 1, 8)
            case 3:
                return self._block(
                    self.random.choice(["blockquote", "pre", "div"]), 3, 80
                )
            case 4 if self.named > 0.5:
                return self.random.choice(
                    [self._advert, self._sidebar, self._form, self._notice]
                )()
        return self._block("p", self.random.choice([1, 20]), 200)

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        parts = [
            self._prose(min_words, max_words),
            *self._some(0.2, lambda: self._prose(1, 5)),
        ]
        self.article.append(" ".join(parts))
        return f"<{tag}>{' <a href=/>'.join(map(escape, parts))}{'</a>' * (len(parts) - 1)}</{tag}>"

    def _header(self) -> str:
        site_name = (
            self._filler("h1", 1, 5)
            if self._chance(self.tagged + self.named / 2)
            else self._filler("a", 1, 5)
        )
        return self._box(
            "header",
            "frame",
            site_name + "".join(self._some(0.5, self._menu, self._note)),
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            "frame",
            self._note() + "".join(self._some(0.4, self._anchors, self._note)),
        )

    def _menu(self) -> str:
        return self._box("nav", "navigation", self._anchors())

    def _links(self) -> str:
        return self._box("div", "aside", self._anchors(12))

    def _sidebar(self) -> str:
        contents = self._some(
            0.5, self._links, self._note, lambda: self._filler("p", 10, 120)
        )
        parts = [self._filler("h3", 1, 4), *contents]
        return self._box("aside", "aside", "".join(parts))

    def _notice(self) -> str:
        return self._box("div", "notice", self._note())

    def _advert(self) -> str:
        return self._box("div", "advert", self._note())

    def _form(self) -> str:
        return f"<form>{self._note()}<input name=q></form>"

    def _comments(self) -> str:
        tag = self.random.choice(["div", "li", "article"])
        comments = self._some(0.6, lambda: self._filler("h3", 1, 3))
        for _ in range(self._between(1, 9)):
            comment = "".join(
                self._some(0.6, lambda: self._filler("div", 1, 4))
            ) + self._filler("p", 4, 150)
            comments.append(
                self._box(
                    tag,
                    self.random.choice(["comments", "comments", "content"]),
                    comment,
                    0.6,
                )
            )
        return self._box("section", "comments", "".join(comments))

    def _anchors(self, max_words: int = 3) -> str:
        links = [
            f"<a href=/>{escape(self._prose(1, max_words))}</a>"
            for _ in range(self._between(2, 10))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _note(self) -> str:
        return self._filler(self.random.choice(["p", "span"]), 2, 50)

    def _filler(self, tag: str, min_words: int, max_words: int) -> str:
        # The trailing pilcrow stops boilerplate from matching an article block, which would make the labels ambiguous.
        return f"<{tag}>{escape(self._prose(min_words, max_words))}&para;</{tag}>"

    def _box(
        self, tag: str, token_group: str, inner_html: str, class_probability: float = 1
    ) -> str:
        has_class = self._chance(
            class_probability
            * (self.named if tag not in ("div", "section") else self.named > 0)
        )
        tag = tag if self._chance(self.tagged) else "div"
        class_name = (
            self.random.choice(TOKEN_GROUPS[token_group].split()) if has_class else ""
        )
        return f'<{tag} class="{"post-" * self._chance(0.1)}{class_name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.3):
            class_name = (
                self.random.choice(["", "", "content", "main"])
                if self._chance(self.named)
                else ""
            )
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def _prose(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self._between(min_words, max_words))
        )

    def _between(self, low: int, high: int) -> int:
        return int(low * ((high + 1) / low) ** self.random.random())

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _some(self, probability: float, *builders) -> list[str]:
        return [build() for build in builders if self._chance(probability)]


def generate_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate a random page from `words` and return its HTML and main-content text."""
    builder = _PageBuilder(words, seed)
    return builder.html(), " ".join(builder.article)
