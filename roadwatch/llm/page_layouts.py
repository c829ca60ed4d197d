"""Random page layouts with known main text, to train and test the extractor.

The words are invented.  Every element carries ``data-keep``: 1 if it holds
main text, 0 if it is page furniture.
"""

from __future__ import annotations

import random


class Layout:
    """Writes one page; ``lines`` collects the main text as it is written."""

    def __init__(self, seed: int):
        self.r = random.Random(seed)
        self.named = self.r.random() < 0.75  # do class names tell what parts are?
        self.semantic = self.r.random() < 0.6  # are there elements such as nav and footer?
        self.lines: list[str] = []

    def words(self, low: int, high: int) -> str:
        r = self.r
        some = ["".join(r.choices("aeinorstlu", k=r.randint(2, 9))) for _ in range(r.randint(low, high))]
        return " ".join(w + r.choices(["", ",", "."], [10, 1, 1])[0] for w in some).capitalize() + r.choice([".", ".", ""])

    def tag(self, name: str, keep: int, inside: str, names: str = "") -> str:
        attributes = f' class="{self.r.choice(names.split())}"' if names and self.named else ""
        return f'<{name} data-keep="{keep}"{attributes}>{inside}</{name}>'

    def part(self, name: str, inside: str, names: str) -> str:
        """Page furniture."""
        return self.tag(name if self.semantic else "div", 0, inside, names)

    def links(self, low: int, high: int, name: str = "ul") -> str:
        items = [self.tag("li", 0, f'<a href="/x">{self.words(1, 4)}</a>') for _ in range(self.r.randint(low, high))]
        return self.tag(name, 0, "".join(items))

    def line(self, name: str, low: int, high: int) -> str:
        text = self.words(low, high)
        self.lines.append(text)
        if self.r.random() < 0.2:
            first, _, rest = text.partition(" ")
            text = f'<{(t := self.r.choice(["b", "em", "a"]))}>{first}</{t}> {rest}' if rest else text
        return self.tag(name, 1, text)

    def linked_item(self) -> str:
        """A list item of the article that is a link as a whole."""
        self.lines.append(text := self.words(2, 12))
        return self.tag("li", 1, f'<a href="/y">{text}</a>')

    def advert(self) -> str:
        r = self.r
        text = self.words(3, 30)
        inside = r.choice([text, self.tag("p", 0, text), f'<a href="/buy">{text}</a>'])
        return self.tag(r.choice(["div", "div", "aside"]), 0, inside, "ad ads advert sponsored promo banner-ad")

    def article(self) -> str:
        r, parts = self.r, [self.line("h1", 2, 14)]
        for _ in range(r.choice([1, 2, 4, 8, 14])):
            kind = r.random()
            if kind < 0.71:
                parts.append(self.line("p", *r.choice([(1, 4), (5, 30), (20, 120)])))
            elif kind < 0.77:
                parts.append(self.line(r.choice(["h2", "h3"]), 1, 8))
            elif kind < 0.83:
                parts.append(self.tag(r.choice(["ul", "ol"]), 1, "".join(self.line("li", 2, 20) for _ in range(r.randint(2, 6)))))
            elif kind < 0.9:
                parts.append(self.tag(r.choice(["ul", "ol"]), 1, "".join(self.linked_item() for _ in range(r.randint(2, 6)))))
            elif kind < 0.92:
                parts.append(self.tag("blockquote", 1, self.line("p", 5, 40)))
            elif kind < 0.94:
                parts.append(self.tag("table", 1, self.tag("tr", 1, "".join(self.line("td", 1, 5) for _ in range(3)))))
            elif kind < 0.97:
                parts.append(self.advert())
            else:
                parts.append(self.tag("div", 0, self.links(2, 5), "share social related"))
        name = r.choice(["article", "main", "article"]) if self.semantic else r.choice(["div", "section"])
        body = self.tag(name, 1, "".join(parts), "content post entry article story post-body main-text")
        return self.tag(r.choice(["div", "main"]), 1, body, "main page-content wrapper") if r.random() < 0.3 else body

    def comments(self) -> str:
        each = [self.tag(self.r.choice(["div", "li"]), 0, self.tag("p", 0, self.words(4, 50)), "comment reply")
                for _ in range(self.r.randint(1, 6))]
        return self.tag(self.r.choice(["section", "div"]), 0, self.tag("h3", 0, "Comments") + "".join(each), "comments disqus replies")

    def side(self) -> str:
        teasers = "".join(self.tag("p", 0, self.words(4, 25)) for _ in range(self.r.randint(0, 3)))
        return self.part("aside", self.tag("h3", 0, self.words(1, 3)) + teasers + self.links(2, 8), "sidebar widget related")

    def form(self) -> str:
        inside = f'{self.tag("label", 0, self.words(1, 4))}<input name="q">{self.tag("button", 0, self.words(1, 2))}'
        return self.tag("form", 0, self.tag("p", 0, self.words(3, 15)) + inside, "newsletter subscribe search-form login")

    def page(self) -> str:
        r = self.r
        maybe = lambda chance, part: part() if r.random() < chance else ""
        top = [maybe(0.5, lambda: self.part("header", self.tag(r.choice(["div", "p", "h2"]), 0, self.words(1, 5)) + maybe(0.5, lambda: self.links(2, 6)), "header masthead site-header")),
               maybe(0.8, lambda: self.part("nav", self.links(3, 9), "nav menu navbar")),
               maybe(0.2, lambda: self.tag("div", 0, self.tag("p", 0, self.words(6, 30)) + self.tag("button", 0, "OK"), "cookie-notice consent notice popup")),
               maybe(0.5, self.advert), maybe(0.2, self.side)]
        body = self.article()
        if r.random() < 0.25:  # a frame named after what else is in it
            body = self.tag("div", 1, body + maybe(0.6, self.side), "layout-sidebar sidebar-left content-sidebar ads-page comments-open wrap")
        end = [maybe(0.3, self.advert), maybe(0.3, self.side), maybe(0.35, self.comments), maybe(0.25, self.form),
               maybe(0.85, lambda: self.part("footer", r.choice(["", "&copy; "]) + self.words(2, 25) + maybe(0.3, lambda: self.links(2, 6)), "footer site-footer"))]
        return ("<!DOCTYPE html><html><head><title>x</title><script>var a='<p>';</script></head><body>"
                + "".join(top) + body + "".join(end) + "</body></html>")


def sample_page(seed: int) -> tuple[str, str]:
    """A page and its main text."""
    layout = Layout(seed)
    html = layout.page()
    return html, "\n".join(layout.lines)
