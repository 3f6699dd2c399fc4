"""Labelled web pages for fitting the block labeller.

The pages are made up: common layouts, filled with random words so that only the
markup and the shape of the text can be learned. ``data-label`` marks each part.
"""

from __future__ import annotations

import random

#: Elements that hold the article in common page layouts.
MAIN = (
    "article", "main", "section id=content", "div class=content", "div class=post-body", "div class=entry-content", "div class=article-body",
    "div id=main", "div role=main", "div class=story", "div class=text", "div",
)
#: Elements around it that hold something else.
OTHER = (
    "nav", "header", "footer", "aside", "form", "div class=menu", "div class=navigation", "div class=navbar", "div class=header", "div class=footer",
    "div class=sidebar", "div id=sidebar", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored",
    "div class=banner", "div class=promo", "div class=cookie-notice", "div class=notice", "div class=consent", "div role=alert", "div class=popup",
    "div class=newsletter", "div class=subscribe", "div class=comments", "section id=comments", "div class=comment", "div class=replies", "ul class=comment-list",
    "div class=related", "div class=recommended", "div class=share", "div class=social", "div class=breadcrumbs", "div class=tags", "div class=widget",
    "div class=copyright", "div class=login", "div class=search",
)
SYLLABLES = "an be cho da el fi gro ha in jo ka lu men no or pi qua re su ti un ver wo xi ya zen".split()


def sentence(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)).capitalize()
    return text + rng.choice([".", ".", ".", "!", "?", "", ":"])


def text(rng: random.Random) -> str:
    """One to many sentences: either side of a page has short and long ones."""
    return " ".join(sentence(rng, rng.randint(1, 14)) for _ in range(rng.choice([1, 1, 1, 2, 4, 9])))


def part(rng: random.Random, element: str, label: str, inside: str) -> str:
    return f"<{element} data-label={label}>{inside}</{element.split()[0]}>"


def other(rng: random.Random) -> str:
    element = rng.choice(OTHER)
    links = "".join(f"<li><a href=/{i}>{sentence(rng, rng.randint(1, 4))}</a></li>" for i in range(rng.randint(1, 6)))
    inside = rng.choice([f"<ul>{links}</ul>", text(rng), f"<p>{text(rng)}</p><p>{text(rng)}</p>", f"<h3>{sentence(rng, 2)}</h3><p>{text(rng)}</p>", f"&copy; {text(rng)}"])
    return part(rng, element, "other", inside)


def article(rng: random.Random) -> str:
    blocks = [f"<h1>{sentence(rng, rng.randint(1, 9))}</h1>"]
    for _ in range(rng.randint(1, 9)):
        blocks.append(rng.choice([
            f"<p>{text(rng)}</p>", f"<p>{text(rng)}</p>", f"<p>{text(rng)}", f"<p><b>{text(rng)}<br>", f"<h2>{sentence(rng, 3)}</h2>", f"<blockquote>{text(rng)}</blockquote>",
            f"<ul><li>{text(rng)}</li><li><a href=/x>{text(rng)}</a></li></ul>", f"<p>{text(rng)} <a href=/y>{sentence(rng, 3)}</a></p>", f"<pre>{text(rng)}</pre>",
            f"<table><tr><td>{sentence(rng, 1)}</td><td>{sentence(rng, 2)}</td></tr></table>", other(rng) if rng.random() < 0.5 else f"<div>{text(rng)}</div>"]))
    return part(rng, rng.choice(MAIN), "main", "".join(blocks))


def labelled_pages(count: int = 500, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    around = lambda: "".join(other(rng) for _ in range(rng.randint(0, 4)))
    return [f"<html><head><title>{sentence(rng, 4)}</title></head><body>{around()}{article(rng)}{around()}</body></html>" for _ in range(count)]
