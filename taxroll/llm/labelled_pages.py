"""Labelled pages that the model of page structure is trained on.

The pages are made up, put together at random from parts that are common on the web: an article in
one of several kinds of wrapping or in none, with texts of every length, among menus, notices,
adverts, side columns and comments. ``data-main`` tells whether what an element holds belongs to
the article (1) or not (0); elements without it follow the one around them.
"""

from __future__ import annotations

from random import Random

PAGES = 400
WORDS = "the river rose slowly through night and by morning lower fields were under water but roads stayed closed until evening".split()
WRAPPINGS = (
    "<article {}>", "<main {}>", '<div class="content" {}>', '<div id="story" {}>', '<div class="post-body" {}>',
    "<section {}>", "<div {}>", "<div {}>", "<div {}>",
)
NAMED_SURROUNDINGS = ("ad", "cookie-notice", "banner", "share", "related", "newsletter", "breadcrumbs", "sidebar", "promo", "menu")


class PageWriter:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def text(self, longest: int = 150) -> str:
        """From one word to ``longest``, short and long ones equally likely."""
        return " ".join(self.random.choices(WORDS, k=int(longest ** self.random.random()))).capitalize() + "."

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.text(5)}</a>' for i in range(self.random.randint(2, 7))]
        return self.random.choice(("<ul><li>" + "</li><li>".join(items) + "</li></ul>", " ".join(items)))

    def comments(self) -> str:
        each = "".join(f'<div class="comment"><p>{self.text()}</p></div>' for _ in range(self.random.randint(1, 6)))
        return f'<div id="comments" data-main="0"><h3>Comments</h3>{each}</div>'

    def surroundings(self) -> str:
        """A part that does not belong to the article, wherever it stands."""
        inside = self.random.choice((self.links(), f"<p>{self.text(40)}</p>", self.text(40), f"<h3>{self.text(4)}</h3>{self.links()}"))
        kind = self.random.choice(("nav", "header", "footer", "aside", "form", "named", "named", "named", "comments"))
        if kind == "comments":
            return self.comments()
        if kind == "form":
            return f'<form data-main="0"><label>{self.text(4)}</label><p>{self.text(12)}</p><button>{self.text(2)}</button></form>'
        if kind == "named":
            return f'<div class="{self.random.choice(NAMED_SURROUNDINGS)}" data-main="0">{inside}</div>'
        return f'<{kind} data-main="0">{inside}</{kind}>'

    def block(self) -> str:
        """A part of the article."""
        kind = self.random.choice(("p",) * 12 + ("h2", "h3", "list", "links", "quote", "table", "pre", "figure", "section", "plain"))
        if kind == "list":
            return "<ul>" + "".join(f"<li>{self.text(30)}</li>" for _ in range(self.random.randint(2, 5))) + "</ul>"
        return {
            "p": f"<p>{self.text()}</p>", "h2": f"<h2>{self.text(8)}</h2>", "h3": f"<h3>{self.text(8)}</h3>", "links": self.links(),
            "quote": f"<blockquote><p>{self.text(60)}</p></blockquote>", "pre": f"<pre>{self.text(20)}</pre>",
            "table": f"<table><tr><th>{self.text(3)}</th><td>{self.text(9)}</td></tr></table>",
            "figure": f"<figure><figcaption>{self.text(15)}</figcaption></figure>",
            "section": f"<section><h2>{self.text(8)}</h2><p>{self.text()}</p></section>", "plain": f"<div>{self.text()}</div>",
        }[kind]

    def page(self) -> str:
        parts = [f"<h1>{self.text(12)}</h1>"] * (self.random.random() < 0.8)
        for _ in range(self.random.randint(1, 9)):
            parts.append(self.surroundings() if self.random.random() < 0.08 else self.block())
        around = [[self.surroundings() for _ in range(self.random.randint(0, 3))] for _ in range(2)]
        if self.random.random() < 0.25:
            if self.random.random() < 0.2:
                parts = [self.text()]
            return f'<html data-main="1"><body>{"".join([*around[0], *parts, *around[1]])}</body></html>'
        if self.random.random() < 0.3:
            around[0].append(f'<div data-main="0">{self.links()}</div>')
        wrapping = self.random.choice(WRAPPINGS).format('data-main="1"')
        end = f"</{wrapping[1:].split()[0]}>"
        return f"<html><body>{''.join(around[0])}{wrapping}{''.join(parts)}{end}{''.join(around[1])}</body></html>"


def labelled_pages(count: int = PAGES, seed: int = 1) -> list[str]:
    """``count`` pages, the same for the same seed."""
    writer = PageWriter(seed)
    return [writer.page() for _ in range(count)]
