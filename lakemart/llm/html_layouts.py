"""Generate synthetic training pages with ground-truth labels from corpus snippets.

Crawled pages are unlabeled, and training on those with good markup would only teach a model to rely on the markup.
Generated pages vary in layout and in how informative their markup is, including pages with no hints at all. Article
and boilerplate text are sampled from the same snippets, so the model has to learn from structure.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from lakemart.llm.html_blocks import NAMES_BY_KIND, Block, parse_blocks

# Private-use sentinel character that identifies article blocks after parsing.
_MARK = "\ue000"

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "header": ("header",),
    "menu": ("nav",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}


def generate_page(
    rng: random.Random, snippets: Sequence[str]
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and their labels (True for article content)."""
    blocks = parse_blocks(_PageGenerator(rng, snippets).page())
    labels = [_MARK in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_MARK, "") or _MARK
    return blocks, labels


class _PageGenerator:
    """Generates one page in a random style: semantic tag rate, descriptive class name rate and paragraph markup."""

    def __init__(self, rng: random.Random, snippets: Sequence[str]) -> None:
        self._rng, self._snippets = rng, snippets
        self._semantic, self._named = rng.choice(
            [(1, 1), (0.9, 0.3), (0.5, 0.7), (0, 1), (0, 0.6), (0, 0), (0, 0)]
        )
        self._coded = self._chance(0.75)
        div_template = f"<div{self._code('paragraph')}>{{}}</div>"
        rare_templates = [
            div_template,
            div_template,
            div_template.format("<p>{}</p>"),
            "{}<br><br>",
        ]
        self._linking = rng.choice([0, 0.2, 0.2, 0.9])
        self._paragraph = rng.choice(["<p>{}</p>"] * 6 + rare_templates)

    def page(self) -> str:
        if self._chance(0.12):
            return self._table_page() if self._chance(0.7) else self._article("")
        top = self._some(0.45, self._notice, self._header, self._menu, self._advert)
        below_article = self._some(
            0.3, self._teasers, self._comments, self._comments, self._form, self._advert
        )
        bottom = self._some(0.8, self._footer) + self._some(0.2, self._notice)
        in_article, below_article = (
            (below_article, "") if self._chance(0.2) else ("", below_article)
        )
        middle = (
            self._article(in_article) + below_article
            if self._chance(0.9 if self._named == 1 else 0.99)
            else ""
        )
        columns = [
            self._maybe_wrapped(middle),
            self._some(0.5, self._sidebar),
            self._some(0.1, self._sidebar),
        ]
        self._rng.shuffle(columns)
        page = self._maybe_wrapped(top + self._maybe_wrapped("".join(columns)) + bottom)
        return f"<form>{page}</form>" if self._chance(0.02) else page

    def _table_page(self) -> str:
        """Generate a page with a legacy table-based layout."""

        def make_cell() -> str:
            links = self._links(3) if self._chance(0.5) else ""
            return f"<td>{links or self._rng.choice([self._text(1, 40), self._line(), self._sidebar()])}</td>"

        article = f"<td>{self._headline()}{self._body()}</td>"
        rows = (
            self._some(0.8, make_cell),
            self._some(0.7, make_cell) + article + self._some(0.5, make_cell),
            self._some(0.8, make_cell),
        )
        return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"

    def _article(self, suffix: str) -> str:
        headline = self._headline()
        body = self._some(0.05, self._menu, self._advert) + self._body()
        suffix = self._some(0.1, self._footer, self._menu) + suffix
        if self._chance(0.1):
            return headline + self._region("content", body + suffix)
        if self._chance(0.3):
            return (
                self._wrapped(headline + body + suffix)
                if self._chance(0.6)
                else headline + body
            )
        headline = self._region("header", headline) if self._chance(0.2) else headline
        return self._region(
            "content", self._some(0.08, self._menu) + headline + body + suffix
        )

    def _headline(self) -> str:
        template = self._rng.choice(
            ["<h1>{}</h1>"] * 7
            + ["<h2>{}</h2>", "<h2>{}</h2>", "<div>{}</div>", "", ""]
        )
        return template.format(_MARK + self._text(1, 14))

    def _body(self) -> str:
        parts = [self._prose()]
        for _ in range(self._rng.choice([0, 0, 1, 2, 3, 5, 8, 12, 24])):
            parts.append(
                self._some(0.04, self._advert, self._teasers, self._form)
                + self._article_part()
            )
        if self._chance(0.25):
            tag = self._rng.choice(["section", "div"])
            class_attr = self._code("group")
            size = self._rng.randint(1, 6)
            groups = (
                f"<{tag}{class_attr}>{''.join(parts[i : i + size])}</{tag}>"
                for i in range(0, len(parts), size)
            )
            parts = [
                group + self._some(0.3 * self._named, self._advert) for group in groups
            ]
        return self._maybe_wrapped("".join(parts))

    def _article_part(self) -> str:
        if self._chance(0.7):
            return self._prose()
        common = [
            ("{}", "<h2>{}</h2>", 1, 10),
            ("{}", "<h3>{}</h3>", 1, 10),
            ("<ul>{}</ul>", "<li>{}</li>", 5, 60),
        ]
        outer, inner, max_items, max_words = self._rng.choice(
            [
                *common * 2,
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 80),
                ("{}", "<pre>{}</pre>", 1, 80),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, 30),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 6, 20),
            ]
        )
        element = outer.format(
            self._several(
                1, max_items, lambda: inner.format(_MARK + self._text(1, max_words))
            )
        )
        return element + self._some(0.7, self._prose)

    def _prose(self) -> str:
        link_suffix = (
            f" {self._link(4)} {self._text(1, 20)}"
            if self._chance(self._linking)
            else ""
        )
        return self._paragraph.format(
            _MARK + self._text(self._rng.choice([1, 10, 30]), 400) + link_suffix
        )

    def _header(self) -> str:
        title = self._rng.choice(["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>"])
        title = title.format(self._link(3) if self._chance(0.5) else self._text(1, 3))
        return self._region(
            "header", title + self._some(0.4, self._line) + self._some(0.6, self._menu)
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _teasers(self) -> str:
        return self._region("sidebar", self._some(0.6, self._heading) + self._links(10))

    def _sidebar(self) -> str:
        def make_widget() -> str:
            return self._maybe_wrapped(
                self._some(0.6, self._heading)
                + self._some(0.6, self._line, self._teasers)
            )

        return self._region(
            "sidebar",
            (
                self._several(1, 3, make_widget)
                if self._chance(0.8)
                else self._text(3, 60)
            ),
        )

    def _advert(self) -> str:
        return self._region(
            "advert",
            self._rng.choice([self._text(2, 40), self._link(20), self._line()]),
        )

    def _notice(self) -> str:
        return self._region(
            "notice", self._rng.choice([self._text(5, 60), self._line()])
        )

    def _form(self) -> str:
        return self._region(
            "form",
            self._some(0.5, self._heading, self._line)
            + f"<form>{self._text(1, 4)}</form>",
        )

    def _footer(self) -> str:
        copyright_sign = "© " if self._chance(0.6) else ""
        return self._region(
            "footer",
            self._some(0.4, self._menu, self._line)
            + copyright_sign
            + self._text(2, 30),
        )

    def _comments(self) -> str:
        author = self._rng.choice(
            [
                "<div>{}</div>",
                "<h4>{}</h4>",
                "<b>{}</b> ",
                "<p><a href=#>{}</a></p>",
                "",
            ]
        )
        tag = self._rng.choice(["div", "div", "li", "article"])
        class_attr = self._attribute("comment")
        body = self._rng.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "{}",
                f"<div{self._attribute('content')}><p>{{}}</p></div>",
            ]
        )

        def make_comment() -> str:
            return f"<{tag}{class_attr}>{author.format(self._text(1, 4))}{body.format(self._text(4, 200))}</{tag}>"

        thread = self._several(1, 6, make_comment if self._chance(0.8) else self._line)
        return self._region("comment", self._some(0.6, self._heading) + thread)

    def _links(self, max_words: int) -> str:
        outer, inner = self._rng.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 3
            + [("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        return outer.format(
            self._several(2, 7, lambda: inner.format(self._link(max_words)))
        )

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>"

    def _line(self) -> str:
        return (
            f"<p>{self._text(3, 80)} {self._link(3) if self._chance(0.3) else ''}</p>"
        )

    def _link(self, max_words: int) -> str:
        return f"<a href=#>{self._text(1, max_words)}</a>"

    def _text(self, min_words: int, max_words: int) -> str:
        """Return the leading words of a random snippet, with a log-uniform word count."""
        word_count = round(min_words * (max_words / min_words) ** self._rng.random())
        text = " ".join(
            self._rng.choice(self._snippets).split(maxsplit=word_count)[:word_count]
        )
        return html.escape(text) + ("." if max_words > 15 and self._chance(0.7) else "")

    def _region(self, kind: str, content: str) -> str:
        tag = self._rng.choice(["div"] * 5 + ["section"])
        if kind in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = self._rng.choice(_SEMANTIC_TAGS[kind])
            if self._chance(0.6):
                return f"<{tag}>{content}</{tag}>"
        return f"<{tag}{self._attribute(kind)}>{content}</{tag}>"

    def _attribute(self, kind: str) -> str:
        class_name = self._rng.choice(NAMES_BY_KIND[kind].split())
        return f" class={class_name}" if self._chance(self._named) else self._code(kind)

    def _code(self, kind: str) -> str:
        """Return an opaque class attribute shared by elements of the same kind, if this page uses them."""
        return f" class=x{kind}" if self._coded else ""

    def _wrapped(self, content: str) -> str:
        """Wrap the content in a div. A wrapper around the article headline may get a misleading class name."""
        class_names = ["", "", "", "main", "content"] * 2
        if f"<h1>{_MARK}" in content:
            class_names += [
                "has-sidebar",
                "post comments-open",
                "no-ads with-menu",
                "content-with-sidebar",
            ]
        class_name = self._rng.choice(class_names) if self._chance(self._named) else ""
        class_attr = f" class='{class_name}'" if class_name else self._code("wrapper")
        return f"<div{class_attr}>{content}</div>"

    def _maybe_wrapped(self, content: str) -> str:
        return self._wrapped(content) if self._chance(0.35) else content

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        """Call each builder with the given probability, in random order, and concatenate the results."""
        return "".join(
            build()
            for build in self._rng.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _several(self, min_items: int, max_items: int, build: Callable[[], str]) -> str:
        return "".join(build() for _ in range(self._rng.randint(min_items, max_items)))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
