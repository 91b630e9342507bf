"""Made-up web pages with labelled blocks, to train the block labeller on.

Layouts, tag names, class names and boilerplate phrases vary as they do on real
sites; the article's words are invented, so the labeller can't learn a topic.
"""

from __future__ import annotations

import random

#: Words that sites put into class names and ids around things that aren't the article.
ASIDE_NAMES = ("ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "sidebar", "side", "widget", "related", "recommended",
               "menu", "nav", "navbar", "navigation", "breadcrumb", "header", "footer", "cookie", "cookie-notice", "notice", "consent", "popup",
               "newsletter", "subscribe", "share", "social", "comments", "comment", "replies", "discussion", "login", "search", "tags", "copyright")
ARTICLE_NAMES = ("article", "content", "main", "post", "entry", "entry-content", "post-body", "story", "text", "article-body", "body")
PHRASES = ("Subscribe to our newsletter", "All rights reserved", "Accept all cookies", "We use cookies to improve this site", "Log in", "Sign up",
           "Share this page", "Read more", "Related articles", "Privacy policy", "Terms of use", "Leave a reply", "Contact us", "Advertisement",
           "Alle Rechte vorbehalten", "Mentions légales", "Todos los derechos reservados", "Impressum", "Datenschutz")


def sample_page(rng: random.Random) -> tuple[str, list[bool]]:
    """(html, whether each text block belongs to the article)."""
    parts: list[str] = []
    labels: list[bool] = []
    syllables = ("an", "ber", "co", "de", "en", "fi", "gra", "hel", "is", "jo", "ka", "lo", "mi", "no", "or", "pu", "qua", "re", "sto", "tu", "é", "ü")
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    sentence = lambda low=4, high=25: " ".join(word() for _ in range(rng.randint(low, high))).capitalize() + rng.choice((".", ".", "", "!"))

    def block(tag: str, text: str, own: bool, inner: str = "{}") -> None:
        parts.append(f"<{tag}>{inner.format(text)}" + ("" if tag in ("p", "li") and rng.random() < 0.15 else f"</{tag.split()[0]}>"))
        labels.append(own)

    def links(count: int) -> None:
        parts.append("<ul>")
        for _ in range(count):
            block("li", rng.choice((word(), word(), rng.choice(PHRASES))), False, '<a href="/x">{}</a>')
        parts.append("</ul>")

    def aside() -> None:
        name, attribute = rng.choice(ASIDE_NAMES), rng.choice(("class", "class", "id"))
        tag = rng.choice(("div", "div", "section", "aside", "nav", "header", "footer", "form"))
        own = f'{tag} {attribute}="{name}"' if tag in ("div", "section") or rng.random() < 0.5 else tag
        kind = rng.random()
        if kind < 0.3:
            block(own, rng.choice((sentence(), sentence(), rng.choice(PHRASES), "© " + sentence(2, 8))), False)
            return
        parts.append(f"<{own}>")
        if kind < 0.6:
            links(rng.randint(2, 8))
        else:
            for _ in range(rng.randint(1, 4)):
                block(rng.choice(("p", "div", "h3", "span")) if kind < 0.9 else "p", rng.choice((sentence(), rng.choice(PHRASES))), False)
        parts.append(f"</{tag}>")

    for _ in range(rng.randint(0, 3)):
        aside()
    outer = rng.choice(("article", "article", "main", "div", "section"))
    parts.append(f'<{outer} class="{rng.choice(ARTICLE_NAMES)}">' if outer in ("div", "section") or rng.random() < 0.3 else f"<{outer}>")
    if rng.random() < 0.9:
        block(rng.choice(("h1", "h1", "h2")), sentence(2, 12), True)
    steady = rng.random() < 0.5  # many articles are plain paragraphs
    for _ in range(rng.randint(0 if labels and labels[-1] else 1, rng.choice((6, 14, 14, 70)))):
        kind = rng.random() * (0.75 if steady else 1)
        if kind < 0.75:
            block("p", sentence(1, rng.choice((1, 6, 50))), True, rng.choice(("{}", "{}", "<b>{}", "<b>{}<br>", "<em>{}</em>")))
        elif kind < 0.85:
            block(rng.choice(("h2", "h3", "blockquote", "li", "pre", "td")), sentence(1, 20), True)
        elif kind < 0.89:
            tag = rng.choice(("ul", "ul", "ol"))
            parts.append(f"<{tag}>")
            for _ in range(rng.randint(1, 7)):
                block("li", sentence(1, rng.choice((3, 20))), True, rng.choice(("{}", "{}", "<b>{}</b>")))
            parts.append(f"</{tag}>")
        elif kind < 0.94:
            aside()
        else:
            block("p", sentence(), True, '{} <a href="/y">' + word() + "</a>")
    parts.append(f"</{outer}>")
    for _ in range(rng.randint(0, 3)):
        aside()
    return "<html><head><title>" + sentence() + "</title></head><body>" + "".join(parts) + "</body></html>", labels
