"""Labelled pages to train the page extractor on.

Each page follows one of many site designs: a region is marked by its own tag, by a class
name as designers choose it, or not at all. Words are invented, so that the model learns from
markup and from the shape of texts, never from what they say.
"""

from __future__ import annotations

import random

#: For each kind of region that is not the article: tags and class names that mark it.
REGIONS = {
    "menu": ("nav", "nav menu navbar navigation breadcrumb breadcrumbs topbar links toc pagination tabs"),
    "header": ("header", "header masthead banner logo branding tagline top"),
    "notice": ("div", "notice cookie cookies consent gdpr alert popup modal overlay warning message paywall"),
    "advert": ("div", "ad ads advert advertisement adsense sponsor sponsored promo promotion banner outbrain taboola"),
    "sidebar": ("aside", "sidebar aside widget widgets related popular trending recommended recent more tags"),
    "form": ("form", "form newsletter subscribe signup search login contact"),
    "share": ("div", "share sharing social follow buttons tools meta byline"),
    "comments": ("section", "comments comment replies reply discussion respond disqus reactions thread"),
    "footer": ("footer", "footer copyright colophon legal bottom credits sitemap"),
}
ARTICLE = ("article", "article content post entry story main body text page single blog prose")
_BEFORE = ["notice", "header", "menu", "advert", "form", "sidebar"]
_AFTER = ["share", "advert", "comments", "sidebar", "form", "menu", "notice"]


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.article: list[str] = []

    def words(self, low: int, high: int) -> str:
        letters = self.rng.choice(["etaoinshrdlu", "éàçñóüßäöeantr", "авеинорст", "日本語文字書読"])
        return " ".join(
            "".join(self.rng.choices(letters, k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(low, high))
        )

    def sentences(self, longest: int) -> str:
        return " ".join(self.words(1, longest).capitalize() + self.rng.choice(".....!?") for _ in range(self.rng.randint(1, 5)))

    def region(self, tag: str, names: str, inside: str) -> str:
        """``inside`` marked by tag and name, by one of them, or rarely by neither."""
        rng, names = self.rng, names.split()
        name = rng.choice(names)
        if rng.random() < 0.4:
            name = rng.choice([f"site-{name}", f"{name}-wrapper", f"{name} {rng.choice(names)}", f"{name}_{rng.randint(1, 9)}", f"main-{name}"])
        marked = f' {rng.choice(["class", "class", "id"])}="{name}"'
        kind = rng.random()
        if kind < 0.3:
            return f"<{tag}>{inside}</{tag}>" if tag != "div" else f"<div{marked}>{inside}</div>"
        if kind < 0.45:
            return f"<{tag}{marked}>{inside}</{tag}>"
        return f"<div{marked}>{inside}</div>" if kind < 0.93 else f"<div>{inside}</div>"

    def links(self) -> str:
        items = [f'<a href="/{k}">{self.words(1, 3)}</a>' for k in range(self.rng.randint(2, 7))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.rng.random() < 0.7 else " ".join(items)

    def aside(self, kind: str) -> str:
        """A region that is not part of the article."""
        rng = self.rng
        tag, names = REGIONS[kind]
        if kind == "menu" or (kind in ("sidebar", "footer", "header") and rng.random() < 0.5):
            inside = self.links()
        elif kind == "comments":
            inside = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f"<div><b>{self.words(1, 2)}</b><p>{self.sentences(20)}</p></div>" for _ in range(rng.randint(1, 4))
            )
        elif kind == "form":
            inside = f"<p>{self.sentences(8)}</p><label>{self.words(1, 2)}</label><input name=q><button>Go</button>"
            return self.region(tag, names, inside if rng.random() < 0.5 else f"<form>{inside}</form>")
        elif kind == "footer":
            inside = f"<p>&copy; {self.words(1, 3)} &middot; {self.sentences(10)}</p>" if rng.random() < 0.5 else f"&copy; {self.sentences(12)}"
        else:
            inside = self.sentences(12) if rng.random() < 0.6 else f'<p>{self.sentences(12)}</p><a href="#">{self.words(1, 4)}</a>'
        return self.region(tag, names, inside)

    def text(self, tag: str, text: str) -> str:
        self.article.append(text)
        return f"<{tag}>{text}</{tag}>"

    def body(self) -> str:
        """The article's own blocks, with a foreign region in between now and then."""
        rng = self.rng
        parts = [self.text("h1", self.words(1, 10))]
        paragraph = rng.choice(["p", "p", "p", "p", "div"])
        for _ in range(rng.randint(1, 12)):
            kind = rng.random()
            if kind < 0.7:
                parts.append(self.text(paragraph, self.sentences(rng.choice([1, 6, 25]))))
            elif kind < 0.78:
                parts.append(self.text("h2", self.words(1, 6)))
            elif kind < 0.86:
                parts.append("<ul>" + "".join(self.text("li", self.words(1, 12)) for _ in range(rng.randint(1, 4))) + "</ul>")
            elif kind < 0.93:
                parts.append(self.text(rng.choice(["blockquote", "pre", "td", "figcaption"]), self.sentences(12)))
            else:
                parts.append(self.aside(rng.choice(["advert", "share", "sidebar", "form"])))
        return "".join(parts)

    def page(self) -> tuple[str, str]:
        rng = self.rng
        before = "".join(self.aside(k) for k in _BEFORE if rng.random() < 0.5)
        article = self.region(*ARTICLE, self.body())
        after = "".join(self.aside(k) for k in _AFTER if rng.random() < 0.4) + self.aside("footer")
        if rng.random() < 0.3:  # comments and the like inside the wrapper of the article
            article = self.region("main", ARTICLE[1], article + self.aside(rng.choice(["comments", "sidebar", "share"])))
        return f"<html><body>{before}{article}{after}</body></html>", " ".join(" ".join(self.article).split())


def sample_pages(count: int = 500, seed: int = 1) -> list[tuple[str, str]]:
    """``count`` pages and the text of the article in each."""
    return [_Writer(seed * 1_000_003 + k).page() for k in range(count)]
