"""Labelled pages for training the main-text model: invented words in the page layouts that sites commonly use.

Each page is HTML in which the text blocks of the article carry a mark, so labels are known by construction.
"""

from __future__ import annotations

import random

MARK = "⁠"
# Names that sites give to the parts of a page, by part.
NAMES = {
    "article": "article content entry-content post-content post-body story-body main-content article-body text blog-post single-post page-content",
    "menu": "nav navigation menu main-menu navbar site-nav breadcrumb breadcrumbs topbar toc pagination tabs",
    "header": "header site-header masthead page-header top-header branding logo",
    "footer": "footer site-footer page-footer bottom-bar copyright colophon credits",
    "sidebar": "sidebar side-bar aside widget widgets right-column related related-posts recommended trending tags archive",
    "notice": "cookie cookie-banner consent notice alert banner gdpr popup modal newsletter overlay disclaimer message",
    "advert": "ad ads advert advertisement sponsored promo promotion adsense banner-ad sponsor partner-content",
    "form": "form search search-form login signup subscribe contact-form subscription",
    "comments": "comments comment comment-list reader-comments discussion responses disqus replies comment-body reply feedback",
    "share": "share social social-share sharing follow-us author-bio byline meta post-meta",
}
TAGS = {
    "article": "article main div section", "menu": "nav div ul", "header": "header div", "footer": "footer div", "sidebar": "aside div section",
    "notice": "div section dialog aside", "advert": "div aside section p", "form": "form div", "comments": "section div ol ul", "share": "div p ul",
}


class PageMaker:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def prose(self, least: int, most: int) -> str:
        words = ["".join(self.rng.choices("aeioulnrstdmk", k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(least, most))]
        return " ".join(w + ("." if self.rng.random() < 0.08 else "") for w in words).capitalize() + "."

    def shell(self, part: str, inner: str) -> str:
        tag = self.rng.choice(TAGS[part].split())
        named = tag in ("div", "section", "p", "ul", "ol") or self.rng.random() < 0.4
        name = self.rng.choice(NAMES[part].split()) if named else ""
        return f'<{tag} {self.rng.choice(["class", "id"])}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def links(self) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{self.prose(1, 4)}</a></li>' for _ in range(self.rng.randint(2, 12))) + "</ul>"

    def other(self, part: str) -> str:
        if part in ("menu", "sidebar", "share") and self.rng.random() < 0.8:
            return self.shell(part, (f"<h3>{self.prose(1, 3)}</h3>" if part == "sidebar" else "") + self.links())
        if part == "comments":
            return self.shell(part, "".join(f"<div><b>{self.prose(1, 2)}</b><p>{self.prose(3, 90)}</p></div>" for _ in range(self.rng.randint(1, 6))))
        if part == "form":
            return self.shell(part, f"<label>{self.prose(1, 4)}</label><input><p>{self.prose(2, 15)}</p>")
        return self.shell(part, self.prose(2, 40) if self.rng.random() < 0.6 else f"<p>{self.prose(2, 40)}</p>")

    def article(self) -> str:
        blocks = []
        for _ in range(self.rng.choice([1, 1, 2, 3, 5, 8, 14])):
            tag = self.rng.choices(["p", "h2", "li", "blockquote", "pre", "td"], [14, 2, 1, 1, 0.5, 0.5])[0]
            text = MARK + self.prose(*((1, 9) if tag == "h2" else (1, 140)))
            blocks.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>"))
        if self.rng.random() < 0.25:  # text directly in the container, or a paragraph that is never closed
            blocks = [MARK + self.prose(1, 200)] if self.rng.random() < 0.5 else ["<p><b>" + MARK + self.prose(3, 80) + "<br>", *blocks]
        if self.rng.random() < 0.4:
            blocks.insert(self.rng.randint(0, len(blocks)), self.other(self.rng.choice(["advert", "share", "notice", "form", "sidebar"])))
        return self.shell("article", (f"<h1>{MARK}{self.prose(1, 12)}</h1>" if self.rng.random() < 0.8 else "") + "".join(blocks))

    def page(self) -> str:
        before = [self.other(p) for p in ("notice", "header", "menu", "advert", "form") if self.rng.random() < 0.5]
        after = [self.other(p) for p in ("share", "comments", "sidebar", "advert", "footer") if self.rng.random() < 0.55]
        body = "".join(before) + self.article() + "".join(after)
        for _ in range(self.rng.randint(0, 2)):
            body = f'<div class="{self.rng.choice(["wrapper", "container", "page", "row", "site"])}">{body}</div>'
        return f"<html><head><title>{self.prose(1, 8)}</title></head><body>{body}</body></html>"
