"""Generated pages of many layouts, on which the main-text model is trained.

The words are random letters, so the model can learn only from structure, attributes and lengths.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Attribute that says which kind of text begins at an element.
MARK = "data-kind"
ARTICLE = ["article", "div class=article", "div class=post-content", "div id=content", "main", "div class=entry",
           "section class=story", "div", "div class=text", "div class=x1"]
HEADER = ["header", "div class=header", "div id=masthead", "div class=topbar"]
NAVIGATION = ["nav", "div class=menu", "ul class=nav", "div class=breadcrumbs", "div id=navigation"]
FOOTER = ["footer", "div class=footer", "div id=footer", "div class=legal"]
SIDE = ["aside", "div class=sidebar", "div id=sidebar", "div class=widget", "section class=related"]
ADVERT = ["div class=ad", "div class=ads", "div class=advertisement", "div id=sponsor", "section class=promo", "p class=ad"]
NOTICE = ["div class=cookie-notice", "div id=consent", "div class=newsletter", "div role=alert", "div class=notice", "p class=notice"]
COMMENTS = ["section class=comments", "div id=comments", "ol class=comment-list", "div class=disqus", "div id=respond"]
FORM = ["form", "form class=search", "form id=login", "div class=signup"]


def _words(r: random.Random, low: int, high: int) -> str:
    n = r.randint(low, high)
    words = ["".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(1, 10))) for _ in range(n)]
    for i in range(r.randint(3, 12), n, r.randint(5, 14)):
        words[i - 1] += r.choice(".,")
    return " ".join(words).capitalize() + r.choice([".", ".", ""])


def _element(start: str, inner: str, kind: str = "") -> str:
    return f"<{start}{f' {MARK}={kind}' if kind else ''}>{inner}</{start.split()[0]}>"


def _links(r: random.Random) -> str:
    items = [f"<a href=/{i}>{_words(r, 1, 5)}</a>" for i in range(r.randint(2, 12))]
    return f"<ul><li>{'</li><li>'.join(items)}</li></ul>" if r.random() < 0.7 else " | ".join(items)


def _other(r: random.Random, names: list[str]) -> str:
    start = r.choice(names)
    if names in (NAVIGATION, SIDE) and r.random() < 0.8:
        inner = _links(r)
    elif names is COMMENTS:
        inner = "".join(_element(r.choice(["p", "div class=comment", "li", "div"]), _words(r, 2, 80))
                        for _ in range(r.randint(1, 8)))
    elif names is FORM:
        inner = f"<label>{_words(r, 1, 4)}</label><input name=q>{_words(r, 0, 12)}"
    else:
        inner = _words(r, 2, 45)
        inner = inner if r.random() < 0.6 or start[0] == "p" else f"<p>{inner}</p>" * r.randint(1, 2)
    return _element(start, inner, "other")


def _article(r: random.Random) -> str:
    parts = [_element(r.choice(["h1", "h1", "h2"]), _words(r, 1, 12))] if r.random() < 0.8 else []
    for _ in range(r.choice([0, 1, 1, 2, 3, 5, 8, 15, 30])):
        kind, text = r.random(), _words(r, 1, r.choice([12, 60, 150]))
        if kind < 0.12:
            parts.append(f"<p><b>{text}<br>")
        elif kind < 0.8:
            parts.append(f"<p>{text}</p>")
        elif kind < 0.86:
            parts.append(_element(r.choice(["h2", "h3", "blockquote", "pre", "figcaption", "div"]), text))
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{_words(r, 2, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.92:
            parts.append("<table>" + "".join(f"<tr><td>{_words(r, 1, 6)}</td><td>{_words(r, 1, 6)}</td></tr>"
                                             for _ in range(r.randint(2, 5))) + "</table>")
        elif kind < 0.94:
            parts.append(f"{text}<br>")
        else:
            parts.append(f"<p>{text} <a href=/x>{_words(r, 1, 4)}</a> {_words(r, 1, 20)}</p>")
    if r.random() < 0.35:
        parts.insert(r.randint(0, len(parts)), _other(r, r.choice([ADVERT, NOTICE, SIDE, FORM])))
    if r.random() < 0.2:
        parts.append(_other(r, COMMENTS))
    return _element(r.choice(ARTICLE), "".join(parts) or _words(r, 3, 60), "main")


def labelled_pages(n: int, seed: int = 11) -> Iterator[str]:
    r = random.Random(seed)
    for _ in range(n):
        before = [_other(r, names) for names in (NOTICE, HEADER, NAVIGATION, ADVERT, FORM) if r.random() < 0.5]
        after = [_other(r, names) for names in (ADVERT, COMMENTS, SIDE, NOTICE, NAVIGATION) if r.random() < 0.35]
        r.shuffle(before)
        r.shuffle(after)
        middle = "".join([*before[2:], _article(r), *after])
        if r.random() < 0.4:
            middle = _element(r.choice(["div", "div class=wrapper", "main", "div id=page"]), middle)
        end = _other(r, FOOTER) if r.random() < 0.85 else ""
        yield f"<html><head><title>{_words(r, 1, 9)}</title></head><body>{''.join(before[:2])}{middle}{end}</body></html>"
