"""Labelled pages made by rule, from which the page model learns when no others are given.

Each page is put together from the usual parts of a site in varying order,
nesting and naming. Elements that hold the article, and
their parents, carry ``data-main``.
"""

from __future__ import annotations

import random

WORDS = "time people year way day thing world life hand part child eye place work week case point company number group".split()

#: Names that sites give to the parts around an article, by kind of part.
AROUND = {
    "menu": "nav navbar navigation menu topnav breadcrumb breadcrumbs toc pagination pager tabs skip",
    "header": "header masthead banner top logo branding site",
    "footer": "footer colophon bottom copyright legal imprint",
    "sidebar": "sidebar aside widget widgets rail secondary complementary column related recommended popular trending tags",
    "notice": "notice alert cookie cookies consent gdpr banner popup modal overlay message newsletter subscribe promo paywall",
    "advert": "ad ads advert advertisement adsense sponsored sponsor promoted promotion commercial dfp",
    "form": "form search login signup register contact feedback poll",
    "comments": "comments comment discussion disqus replies reply respond responses reader",
    "share": "share sharing social follow toolbar tools actions meta byline author",
}
#: Names of the elements that hold an article.
ARTICLE = "article content post entry story main body text page blog news single hentry prose markdown".split()
TAGS = {"menu": ["nav", "ul", "div"], "header": ["header", "div"], "footer": ["footer", "div"], "sidebar": ["aside", "div", "section"]}
TAGS |= {"notice": ["div", "section", "p"], "advert": ["div", "aside", "ins"], "form": ["form"], "comments": ["section", "div", "ol"], "share": ["div", "ul"]}


def _sentences(rng: random.Random, least: int, most: int) -> str:
    words = [rng.choice(WORDS) for _ in range(rng.randint(least, most))]
    for k in range(0, len(words), rng.randint(5, 12)):
        words[k] = words[k].capitalize()
        if k:
            words[k - 1] += rng.choice([".", ".", ",", "?"])
    return " ".join(words) + "."


def _around(rng: random.Random, kind: str) -> str:
    """A part of the page that is not the article."""
    tag = rng.choice(TAGS[kind])
    name = f' {rng.choice(["class", "id"])}="{" ".join(rng.sample(AROUND[kind].split(), rng.randint(1, 2)))}"' if rng.random() < 0.8 or tag == "div" else ""
    links = "".join(f'<li><a href="/{k}">{" ".join(rng.sample(WORDS, rng.randint(1, 3)))}</a></li>' for k in range(rng.randint(2, 9)))
    if kind in ("menu", "share"):
        inner = links if tag == "ul" else f"<ul>{links}</ul>"
    elif kind == "form":
        inner = f"<label>{rng.choice(WORDS)}</label><input name=q><p>{_sentences(rng, 3, 12)}</p>"
    elif kind == "comments":
        heading = rng.choice(["", "<h2>", "<h3>", "<h4>"])
        inner = f"{heading}{rng.choice(WORDS)}{heading.replace('<', '</')}" if heading else ""
        inner += "".join(f"<div><b>{rng.choice(WORDS)}</b><p>{_sentences(rng, 4, 60)}</p></div>" for _ in range(rng.randint(1, 6)))
    elif kind == "sidebar":
        heading = rng.choice(["h2", "h3", "h4"])
        inner = f"<{heading}>{rng.choice(WORDS)}</{heading}>" + rng.choice([f"<ul>{links}</ul>", f"<p>{_sentences(rng, 5, 40)}</p>"])
    else:
        inner = rng.choice([_sentences(rng, 3, 30), f"<p>{_sentences(rng, 3, 30)}</p>", f"<div>{_sentences(rng, 3, 12)} <a href=/>{rng.choice(WORDS)}</a></div>"])
    return f"<{tag}{name}>{inner}</{tag}>"


def _article(rng: random.Random) -> str:
    parts = [f"<h1 data-main>{_sentences(rng, 2, 10)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 12)):
        text = _sentences(rng, 1, rng.choice([4, 30, 120]))
        kind = rng.random()
        if kind < 0.75:
            inline = rng.choice(["", "", f" <a data-main href=/x>{rng.choice(WORDS)}</a> {_sentences(rng, 3, 20)}", f"<b data-main>{rng.choice(WORDS)}</b>"])
            parts.append(f"<p data-main>{text}{inline}</p>")
        elif kind < 0.82:
            parts.append(f"<h2 data-main>{_sentences(rng, 2, 6)}</h2>")
        elif kind < 0.88:
            parts.append(f"<ul data-main>{''.join(f'<li data-main>{_sentences(rng, 2, 25)}</li>' for _ in range(rng.randint(2, 6)))}</ul>")
        elif kind < 0.91:
            parts.append(f"<blockquote data-main><p data-main>{text}</p></blockquote>")
        elif kind < 0.94:
            parts.append(f"<table data-main><tr data-main><td data-main>{rng.choice(WORDS)}</td><td data-main>{rng.randint(1, 99)}</td></tr></table>")
        else:
            parts.append(_around(rng, rng.choice(["advert", "share", "notice", "sidebar", "form"])))
    name = f' class="{" ".join(rng.sample(ARTICLE, rng.randint(1, 2)))}"'
    tag = rng.choice(["article", "article", "main", "div", "section"])
    body = f"<{tag}{name if rng.random() < 0.6 else ''} data-main>{''.join(parts)}</{tag}>"
    return f'<div class="{rng.choice(ARTICLE)}" data-main>{body}</div>' if rng.random() < 0.3 else body


def labelled_pages(n: int = 400, seed: int = 11) -> list[str]:
    """``n`` pages whose article elements carry ``data-main``; the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        before = [_around(rng, k) for k in ("header", "menu", "notice", "advert") if rng.random() < 0.6]
        after = [_around(rng, k) for k in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.5]
        inner = "".join(before) + _article(rng) + "".join(after)
        pages.append(f"<body data-main>{f'<div id=wrapper data-main>{inner}</div>' if rng.random() < 0.3 else inner}</body>")
    return pages
