"""Labelled web pages to train the main-text model on, laid out in many common ways.

Texts are invented; what the model learns is which surroundings and shapes
of text mark an article and which mark what stands around it.
"""

from __future__ import annotations

import random
import re

#: For each kind of surroundings: elements or class names that pages use for it, and what its blocks look like.
AROUND = {
    "menu": ("nav|div.nav|div.menu|ul.navigation|div.navbar|div#menu|ul.breadcrumb|div.breadcrumbs|div.topbar", "links"),
    "header": ("header|div.header|div#header|div.masthead|div.banner|header.site|div.logo", "short"),
    "footer": ("footer|div.footer|div#footer|footer.site|div.copyright|div.bottom|div.legal", "imprint"),
    "sidebar": ("aside|div.sidebar|div#sidebar|aside.widget|div.widget|div.related|section.related|div.recommended|div.popular|div.rail", "links"),
    "notice": ("div.cookie|div#cookie.banner|div.notice|div.consent|div.alert|section.gdpr|div.popup|div.modal|div.subscribe|div.newsletter|div.promo", "sentence"),
    "advert": ("div.ad|div.ads|div.advert|div.advertisement|div.sponsored|aside.ad|div.sponsor|ins.adsbygoogle|section.promotion", "sentence"),
    "form": ("form|form.search|form#login|div.search|form.subscribe|form.contact", "form"),
    "comments": ("div.comments|section.comments|div#comments|ol.comment.list|div.comment|section#disqus.thread|div.responses|div.replies|section.discussion", "remarks"),
    "sharing": ("div.share|div.social|ul.share|div.tags|div.toolbar|div.pagination|div.pager", "links"),
}
MAIN = "article|main|article.post|div.content|div#content|div.article|div.post|div.entry|div.story|section.article|main#main|div.main|div.text|div.body"


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, 3, 22).capitalize() + rng.choice("...,?!") for _ in range(rng.randint(1, most))).rstrip(",") + "."


def _element(rng: random.Random, names: str, inner: str) -> str:
    """``inner`` in one of the named elements; a dot gives a class, a hash an id."""
    name, *rest = rng.choice(names.split("|")).replace("#", " #").replace(".", " .").split()
    classes = [x[1:] for x in rest if x[0] == "."]
    ids = [x[1:] for x in rest if x[0] == "#"]
    attributes = (f' id="{ids[0]}"' if ids else "") + (f' class="{" ".join(classes)}"' if classes else "")
    return f"<{name}{attributes}>{inner}</{name}>"


def _surroundings(rng: random.Random, kind: str) -> str:
    names, shape = AROUND[kind]
    if shape == "links":
        links = [f'<a href="/{k}">{_words(rng, 1, 4)}</a>' for k in range(rng.randint(2, 8))]
        inner = "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>" if rng.random() < 0.6 else rng.choice([" | ", " ", "<br>"]).join(links)
        inner = (f"<h3>{_words(rng, 1, 3)}</h3>" if rng.random() < 0.3 else "") + inner
    elif shape == "short":
        inner = rng.choice(["<h1>{}</h1>", "<p>{}</p>", "<span>{}</span>", "<a href='/'>{}</a>"]).format(_words(rng, 1, 5))
    elif shape == "imprint":
        inner = rng.choice(["&copy; {} 2024", "<p>&copy; 2021 {}. All rights reserved.</p>", "<p>{}</p>", "<small>{}</small>"]).format(_words(rng, 1, 9))
    elif shape == "form":
        inner = f"<label>{_words(rng, 1, 3)}</label><input name='q'><button>{_words(rng, 1, 2)}</button>" + rng.choice(["", f"<p>{_sentences(rng, 1)}</p>"])
    elif shape == "remarks":
        one = lambda: rng.choice(["<p>{}</p>", "<div class='comment'><b>{}</b><p>{}</p></div>", "<li>{}</li>"]).format(_words(rng, 1, 3), _sentences(rng, 3))
        inner = rng.choice(["", "<h2>Comments</h2>", "<h3>2 replies</h3>"]) + "".join(one() for _ in range(rng.randint(1, 5)))
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<p>{}</p><button>OK</button>"]).format(_sentences(rng, 3))
    return _element(rng, names, inner)


def _unnamed(rng: random.Random, page: str) -> str:
    """The same page with plain elements and with names that say nothing, or none."""
    page = re.sub(r"<(/?)(?:article|main|nav|aside|section|header|footer)\b", r"<\1div", page)
    return re.sub(r' (class|id)="[^"]*"', lambda m: rng.choice(["", f' {m[1]}="x{rng.randint(1, 99)}"']), page)


def labelled_pages(number: int, seed: int = 5, named: bool = True) -> list[str]:
    """Pages in which every character of surroundings stands between ``\\x01`` and ``\\x02``.

    Without ``named``, no element or class name tells what a part of the page is.
    """
    rng, pages = random.Random(seed), []
    for _ in range(number):
        around = lambda kinds, chance: "".join(f"\x01{_surroundings(rng, k)}\x02" for k in kinds.split() if rng.random() < chance)
        body = []
        for _ in range(min(40, int(rng.expovariate(0.15)))):
            body.append(
                rng.choices(
                    ["<p>{}</p>", "<p>{}<br><p>", "<p><b>{}</b></p>", "<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>",
                     "<table><tr><td>{}</td><td>{}</td></tr></table>", "<div>{}</div>", "<figure><img src='a.png'><figcaption>{}</figcaption></figure>", "<p>{} <a href='/x'>{}</a></p>"],
                    [12, 2, 1, 2, 1, 1, 1, 1, 2, 1, 2],
                )[0].format(_sentences(rng, rng.choice([1, 1, 6])), _words(rng, 1, 8))
            )
            if rng.random() < 0.04:
                body.append(around("advert sharing sidebar notice", 0.4))
        title = rng.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>", ""]).format(_sentences(rng, 1))
        inside = around("sharing comments", 0.15)
        main = _element(rng, MAIN, title + "".join(body) + inside)
        before, after = around("notice header menu form advert sidebar", 0.45), around("sharing comments sidebar form advert notice footer", 0.45)
        if rng.random() < 0.3:
            main = _element(rng, "div.wrapper|div.container|div#page|main|div.row|div.layout", main + (after if rng.random() < 0.5 else ""))
        if not named:
            before, main, after = (_unnamed(rng, part) for part in (before, main, after))
        pages.append(f"<html><head><title>{_words(rng, 2, 6)}</title></head><body>{before}{main}{after}</body></html>")
    return pages
