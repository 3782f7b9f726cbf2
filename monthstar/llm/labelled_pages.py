"""Labelled pages that the page model is trained on.

The pages are made up: common layouts, filled with articles and foreign matter.  Both have
blocks of every length, so that length alone speaks for neither.  An element marked ``text``
begins the article, one marked ``rest`` ends it for what it holds; elements without a mark go
with their parent.
"""

from __future__ import annotations

from itertools import product

LABEL = "data-label"
TEXT, REST = f'{LABEL}="text"', f'{LABEL}="rest"'

_STORY = (
    "The river rose again on Tuesday, and the old bridge stayed closed until the water fell. Nobody in the lower town had seen it "
    "that high since the flood of their grandparents, when boats were tied to the doors of the church and bread came by rope. ").split()
#: Words in a block, from a date line to a long paragraph.
_LENGTHS = (1, 2, 5, 11, 22, 90)
_LINKS = "".join(f'<li><a href="/{name}">{name.title()} pages</a></li>' for name in ("news", "sport", "travel", "food", "culture"))


def _words(n: int) -> str:
    return " ".join((_STORY * 2)[:n])


def _before(n: int) -> tuple[str, ...]:
    """What comes before an article, with texts of ``n`` words."""
    return (
        f'<nav><ul>{_LINKS}</ul></nav><div class="ad">{_words(n)}</div>',
        f'<header class="masthead"><div class="logo"><a href="/">The Paper</a></div><nav><ul>{_LINKS}</ul></nav></header>',
        f'<div id="menu"><ul>{_LINKS}</ul></div><div class="cookie-notice"><p>{_words(n)}</p></div>',
        f'<div class="top-bar"><p>{_words(n)}</p></div><div class="nav">{_LINKS}</div><div class="ad">{_words(n)}</div>',
        f'<header><h1>The Paper</h1><p>{_words(n)}</p></header><div class="ad"><p>{_words(n)}</p></div>',
    )


def _after(n: int) -> tuple[str, ...]:
    """What follows an article, with texts of ``n`` words."""
    return (
        f"<footer>&copy; The Paper &middot; {_words(n)}</footer>",
        f'<aside class="sidebar"><h3>Most read</h3><ul>{_LINKS}</ul><p>{_words(n)}</p></aside><footer><p>{_words(n)}</p></footer>',
        f'<section id="comments"><h3>Comments</h3><div class="comment"><p>{_words(n)}</p></div>'
        f'<div class="comment"><p>{_words(5)}</p></div></section><footer><p>About us</p></footer>',
        f'<div class="related"><h4>Related stories</h4><ul>{_LINKS}</ul></div><div class="footer"><p>{_words(n)}</p></div>',
        f'<form class="newsletter"><p>{_words(n)}</p></form><div class="share"><a href="#">Share</a></div><footer><div>Imprint</div></footer>',
    )


_WRAPPERS = (
    (f"<article {TEXT}>", "</article>"),
    (f"<main {TEXT}>", "</main>"),
    (f"<main {TEXT}><article>", "</article></main>"),
    (f'<div class="content" {TEXT}>', "</div>"),
    (f'<div id="wrapper"><div class="post" {TEXT}>', "</div></div>"),
    (f'<div><section class="entry" {TEXT}>', "</section></div>"),
    (f"<div {TEXT}>", "</div>"),
)


def _articles(n: int) -> tuple[str, ...]:
    """Bodies of articles with blocks of ``n`` and other numbers of words; some with foreign matter inside."""
    title, line, own = "<h1>High water at the old bridge</h1>", f"<p>{_words(16)}</p>", f"<p>{_words(n)}</p>"
    return (
        f"{title}{own}",
        f"{title}{own}{line}<p>{_words(70)}</p>{own}",
        f"{title}<p>{_words(48)}</p><h2>{_words(min(n, 11))}</h2><ul><li>{_words(n)}</li><li>New stones</li></ul><blockquote>{own}</blockquote>",
        f'{title}{own * 3}<div class="ad" {REST}>{_words(n)}</div><p>{_words(32)}<a href="/flood">Last year</a> too.</p>',
        f"{title}<table><tr><td>Monday</td><td>2.1 metres</td></tr></table>{own}<figure><figcaption>{_words(min(n, 11))}</figcaption></figure>{line}",
        f'{title}{line}<aside {REST}><h3>Read more</h3><ul>{_LINKS}</ul></aside>{own}',
    )


def _plain(n: int) -> tuple[str, ...]:
    """Pages without a frame, or with hardly any."""
    return (
        f"<html><body {TEXT}>{_words(n)}</body></html>",
        f"<html><body {TEXT}><p>{_words(n)}</p></body></html>",
        f"<html><body {TEXT}><h1>High water</h1><p>{_words(n)}</p><p>{_words(48)}</p></body></html>",
        f"<html><body {TEXT}>{_words(n)}<br>{_words(22)}<footer {REST}>&copy; The Paper</footer></body></html>",
        f"<html><body {TEXT}><nav {REST}><ul>{_LINKS}</ul></nav><h1>High water</h1><p>{_words(n)}</p>{_words(22)}</body></html>",
    )


def labelled_pages() -> list[str]:
    """Every layout with every article; the lengths of the texts around it take turns."""
    framed = []
    for turn, (i, (start, end), j, k) in enumerate(product(range(5), _WRAPPERS, range(6), range(5))):
        own, other = (_LENGTHS[(turn // step) % len(_LENGTHS)] for step in (1, 6))
        framed.append(f"<html><head><title>The Paper</title></head><body>{_before(other)[i]}{start}{_articles(own)[j]}{end}{_after(other)[k]}</body></html>")
    return framed + [page for n in _LENGTHS for page in _plain(n) for _ in range(5)]


def labelled_fragments() -> list[str]:
    """Texts and elements without a page around them: all of it is the article."""
    return [page for n in _LENGTHS for page in (_words(n), f"<p>{_words(n)}</p>", f"<h1>High water</h1><p>{_words(n)}</p>", f"<p>{_words(22)}</p>{_words(n)}")]
