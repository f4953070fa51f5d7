"""Generate labelled training pages by placing corpus paragraphs in random synthetic layouts.

A layout identifies its sections by semantic tags, by class names or not at all, so a model trained
on many layouts uses those hints when present and falls back on density and position otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from html import escape
from itertools import batched
from random import Random

# Every block of the article starts with this private-use character, which serves as its label.
ARTICLE_MARKER = "\ue000"

_PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<blockquote><p>{}</p></blockquote>",
    "{}<br>",
)
_MAX_PARAGRAPH_LENGTH = 3_000


def split_into_paragraphs(blocks: Iterable[str]) -> list[str]:
    """Convert text blocks to layout paragraphs, splitting long blocks. Always returns at least one."""
    chunks = (
        block[start : start + _MAX_PARAGRAPH_LENGTH].replace(ARTICLE_MARKER, "").strip()
        for block in blocks
        for start in range(0, len(block), _MAX_PARAGRAPH_LENGTH)
    )
    return list(filter(None, chunks)) or ["text"]


class SyntheticLayout:
    """A random page layout filled with text from the given paragraphs."""

    def __init__(self, paragraphs: Sequence[str], rng: Random) -> None:
        self._paragraphs, self._rng = paragraphs, rng
        self._tag_rate = rng.choice([0, 0, 0.5, 1, 1])
        self._class_rate = rng.choice([0, 0.7, 1, 1])
        self._usual_shape = (
            rng.choice(_PARAGRAPH_TEMPLATES) if self._chance(0.3) else "<p>{}</p>"
        )
        self._is_table = self._chance(0.12)
        self._clutter = rng.choice([0.1, 0.4, 0.7])

    def page(self) -> str:
        """Render the page as HTML."""
        if self._chance(0.06):
            return self._bare_page()
        after_article = self._some(
            self._comments, self._comments, self._links, self._advert, self._form
        )
        main_column = self._article() + after_article
        if self._chance(0.5):
            main_column = self._box(
                "main", "main", self._some(self._menu, self._advert) + main_column
            )
        sidebar = self._some(self._sidebar, self._sidebar)
        columns = (
            [sidebar, main_column] if self._chance(0.4) else [main_column, sidebar]
        )
        top = self._rng.choice(
            [self._menu, self._menu, self._header, self._header, str]
        )()
        bottom = self._footer() * self._chance(0.9) + self._some(self._notice)
        top += self._some(self._advert, self._advert, self._notice)
        body = self._frame(top, columns, bottom)
        for tag, probability in (("div", 0.3), ("div", 0.1), ("form", 0.03)):
            body = f"<{tag}>{body}</{tag}>" if self._chance(probability) else body
        return f"<html>{'<head></head>' * self._chance(0.9)}<body>{body}</body></html>"

    def _bare_page(self) -> str:
        """Render a short page with no boilerplate and possibly no markup."""
        body = "".join(self._passage() for _ in range(self._rng.randint(1, 3)))
        return self._rng.choice(
            [f"<html><body>{body}", body, self._own(self._paragraph())]
        )

    def _frame(self, top: str, columns: list[str], bottom: str) -> str:
        if self._is_table:
            filler_lines = [self._line(2, 30) * self._chance(0.5) for _ in range(3)]
            middle = [self._some(self._menu), *columns, filler_lines[1]]
            rows = ([filler_lines[0], top], middle, [bottom], [filler_lines[2]])
            return f"<table>{''.join('<tr><td>' + '<td>'.join(row) for row in rows)}</table>"
        middle = "".join(columns)
        class_name = self._rng.choice(["row", "content", "sidebar-layout"])
        return (
            top
            + (self._box("div", class_name, middle) if self._chance(0.3) else middle)
            + bottom
        )

    def _article(self) -> str:
        parts = [
            self._passage() for _ in range(int(self._rng.lognormvariate(1.4, 0.9)) + 1)
        ]
        for render_boilerplate in (
            self._advert,
            self._links,
            self._notice,
            self._form,
            self._link_bar,
        ):
            # Without a tag or class hint, boilerplate prose is indistinguishable from the article.
            if self._chance(self._clutter / 3):
                parts.insert(
                    self._rng.randint(0, len(parts)), self._named(render_boilerplate)
                )
        tag = "h1" if self._chance(0.85) else "h2"
        title = f"<{tag}>{self._own(self._words(1, 12))}</{tag}>" * self._chance(0.9)
        if title and self._chance(0.15):
            title = self._box("header", "entry-header", title)
        if self._chance(0.15):
            sections = batched([title, *parts], self._rng.randint(2, 6))
            body = "".join(
                f"<section>{''.join(section)}</section>" for section in sections
            )
        elif self._chance(0.3):
            body = title + self._box("div", "entry-content", "".join(parts))
        else:
            body = title + "".join(parts)
        body += self._named(self._comments) if self._chance(self._clutter / 4) else ""
        # The article needs no container when every other section has a tag or class hint.
        if self._class_rate == 1 and self._chance(0.15):
            return body
        return self._box("article", "post", body, plain_rate=0.6)

    def _passage(self) -> str:
        """Render one article passage: a paragraph with an optional subheading, a list or a table."""
        draw = self._rng.random()
        text = self._own(self._paragraph())
        if draw < 0.06:
            return f"<h2>{self._own(self._words(1, 8))}</h2><p>{text}</p>"
        if draw < 0.11:
            items = (
                self._own(self._words(1, 20)) for _ in range(self._rng.randint(2, 5))
            )
            return f"<ul>{''.join(f'<li>{item}</li>' for item in items)}</ul>"
        if draw < 0.13:
            cells = "".join(
                f"<td>{self._own(self._words(1, 4))}</td>" for _ in range(2)
            )
            return f"<table>{f'<tr>{cells}</tr>' * self._rng.randint(1, 3)}</table>"
        if draw < 0.25:
            text += f" {self._link()} {self._words(3, 30)}"
        template = (
            self._usual_shape
            if self._chance(0.85)
            else self._rng.choice(_PARAGRAPH_TEMPLATES)
        )
        return template.format(text)

    def _header(self) -> str:
        tag = self._rng.choice(["div", "div", "p", "h1"])
        site_name = self._link() if self._chance(0.6) else self._words(1, 8)
        return self._box(
            "header", "header", f"<{tag}>{site_name}</{tag}>{self._some(self._menu)}"
        )

    def _footer(self) -> str:
        return self._box("footer", "footer", self._some(self._menu) + self._line(3, 40))

    def _menu(self) -> str:
        if self._chance(0.2):
            return self._link_bar()
        return self._box("nav", "menu", self._link_list(2))

    def _link_bar(self) -> str:
        return f"<div>{self._link_list(2)}</div>"

    def _links(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.5)
        return self._box("aside", "related", heading + self._link_list(9))

    def _sidebar(self) -> str:
        parts = [
            self._links() * self._chance(0.8),
            self._line(5, 60) * self._chance(0.6),
        ]
        return self._box(
            "aside", "sidebar", "".join(parts) + self._some(self._advert, self._form)
        )

    def _advert(self) -> str:
        return self._box(
            "div", "ad", self._line(2, 30) + self._link() * self._chance(0.3)
        )

    def _notice(self) -> str:
        button = f"<button>{self._words(1, 2)}</button>" * self._chance(0.5)
        if self._chance(0.15):
            return f"<div hidden>{self._line(5, 40)}</div>"
        return self._box("div", "notice", self._line(5, 40) + button)

    def _form(self) -> str:
        label = self._words(1, 4)
        button = self._words(1, 2)
        fields = f"<label>{label}</label><input><button>{button}</button>"
        return f"<form>{self._line(2, 25) * self._chance(0.6)}{fields * self._chance(0.9)}</form>"

    def _comments(self) -> str:
        tag = self._rng.choice(["div", "div", "article", "li"])
        author_draw = self._rng.random()
        entries = [f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.6)]
        for _ in range(self._rng.randint(1, 4)):
            author = (
                self._link()
                if author_draw < 0.4
                else self._words(1, 3) * (author_draw < 0.8)
            )
            entries.append(f"<{tag}>{author}<p>{self._paragraph()}</p></{tag}>")
        return self._box("section", "comments", "".join(entries))

    def _box(
        self, tag: str, class_name: str, content: str, plain_rate: float = 0.5
    ) -> str:
        """Wrap ``content`` in an element identified by a semantic tag, a class name, both or neither."""
        tag = tag if self._chance(self._tag_rate) and not self._is_table else "div"
        tag_only = tag not in ("div", "section") and self._chance(plain_rate)
        use_class = self._chance(self._class_rate) and not tag_only
        if self._is_table and self._chance(0.5):
            return f'<table><tr><td class="{class_name if use_class else "x"}">{content}</table>'
        return f'<{tag} class="{class_name if use_class else "x"}">{content}</{tag}>'

    def _named(self, render: Callable[[], str]) -> str:
        original_rate, self._class_rate = self._class_rate, 1
        html = render()
        self._class_rate = original_rate
        return html

    def _some(self, *renderers: Callable[[], str]) -> str:
        selected = list(
            dict.fromkeys(render for render in renderers if self._chance(self._clutter))
        )
        self._rng.shuffle(selected)
        return "".join(render() for render in selected)

    def _link_list(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._rng.randint(1, 6))]
        if self._chance(0.35):
            return self._rng.choice([" ", " | "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _link(self, max_words: int = 3) -> str:
        return f"<a href>{self._words(1, max_words)}</a>"

    def _line(self, min_words: int, max_words: int) -> str:
        return self._rng.choice(["{}", "<p>{}</p>"]).format(
            self._words(min_words, max_words)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._rng.randint(min_words, max_words)
        return " ".join(self._paragraph().split(maxsplit=count)[:count])

    def _paragraph(self) -> str:
        return escape(self._rng.choice(self._paragraphs))

    def _own(self, text: str) -> str:
        # The marker replaces the first character, so that text length does not leak the label.
        return ARTICLE_MARKER + text[1:]

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
