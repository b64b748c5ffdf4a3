"""Labelled pages that the main-text model learns from.

The pages are made up for training. ``data-main="1"`` marks an element whose text is
part of the article, ``data-main="0"`` one inside it that is not; descendants inherit
the mark, and everything else is unmarked boilerplate.
"""

import re

_TEXT = (
    "The harbour office opened its new archive on Monday, and visitors came from three towns to see it.",
    "Most of the letters had been kept in a dry cellar, which is why the ink can still be read today.",
    "Later that week the council agreed to fund the work for two more years, despite some doubts.",
    "Nobody expected the ferry to run in winter. It did, and the island shops stayed open as well.",
)
_SHORT = ("Home", "News", "Contact", "About us", "Sign in", "Privacy", "Share", "Older posts", "Search")


def _links(n: int) -> str:
    return "<ul>" + "".join(f'<li><a href="/{i}">{_SHORT[i % len(_SHORT)]}</a></li>' for i in range(n)) + "</ul>"


def _body(mark: str, tag: str, attributes: str, extra: str = "") -> str:
    paragraphs = "".join(f"<p>{text}</p>" for text in _TEXT)
    return (
        f'<{tag} {attributes} {mark}><h1>{_TEXT[0][:40]}</h1>{paragraphs}<h2>{_TEXT[2][:30]}</h2>'
        f"<blockquote><p>{_TEXT[1]}</p></blockquote><ul><li>{_TEXT[3][:50]}</li><li>{_TEXT[1]}</li></ul>"
        f"<pre>{_TEXT[2]}</pre><table><tr><th>Year</th><td>{_TEXT[0]}</td></tr></table>"
        f"<figure><figcaption>{_TEXT[2][:45]}</figcaption></figure><h2>On</h2><p>No</p><ol><li>It</li><li>Short.</li></ol><div><p>Short.</p><p>So</p><p>{_TEXT[3]}</p></div>{extra}</{tag}>"
    )


#: Elements around or inside an article that are not part of it.
_AROUND = (
    f'<header class="site-header masthead"><h1>The Daily Page</h1><p>{_TEXT[0]}</p></header>',
    f"<nav>{_links(6)}</nav>",
    f'<div class="menu navbar navigation" role="navigation">{_links(5)}</div>',
    f'<div class="breadcrumb breadcrumbs">{_links(2)}</div>',
    f"<footer><p>{_TEXT[1]}</p><p>All rights reserved.</p></footer>",
    f'<div id="footer" class="footer copyright"><p>{_TEXT[2]}</p></div>',
    f'<div id="header" class="header banner"><p>{_TEXT[2]}</p></div>',
    f'<aside><h3>More</h3><p>{_TEXT[3]}</p></aside>',
    f'<div id="sidebar" class="sidebar widget"><h3>Popular</h3><p>{_TEXT[1]}</p></div>',
    f'<div class="related recommended popular"><h3>Read next</h3><p>{_TEXT[3]}</p>{_links(4)}</div>',
    f'<div class="ad">{_TEXT[0]}</div>',
    f'<div class="ads advert advertisement sponsored promo promotion">{_TEXT[2]}</div>',
    f'<div class="cookie notice consent cookies alert" role="alert"><p>{_TEXT[1]}</p></div>',
    f'<div class="newsletter subscribe signup popup modal" role="dialog"><p>{_TEXT[3]}</p></div>',
    f'<form><p>{_TEXT[0]}</p><label>Email</label><select><option>One</option></select><button>Send</button></form>',
    f'<div class="share social sharing tags">{_links(3)}</div>',
    f'<section id="comments" class="comments comment replies"><h3>Comments</h3><div class="comment"><p>{_TEXT[1]}</p></div></section>',
    f'<ol class="commentlist discussion"><li class="comment"><p>{_TEXT[2]}</p></li></ol>',
    f'<div class="toolbar pagination pager">{_links(3)}</div>',
)
#: Elements that hold the article, from explicit to plain.
_HOLDERS = (
    ("article", ""),
    ("main", ""),
    ("article", 'class="post entry"'),
    ("div", 'class="article content"'),
    ("div", 'id="content" class="post"'),
    ("section", 'class="story text"'),
    ("div", 'class="entry body" role="main"'),
    ("div", ""),
)


def _inside(element: str) -> str:
    """An element marked as boilerplate within an article."""
    return re.sub(r"^<(\w+)", r'<\1 data-main="0"', element)


def labelled_pages() -> list[str]:
    """Pages with every kind of holder, and boilerplate before, inside and after the article."""
    pages, mark, kinds = [], 'data-main="1"', len(_AROUND)
    own_header = f"<header><h1>{_TEXT[3][:40]}</h1><p>{_SHORT[3]}</p></header>"
    for i, (tag, attributes) in enumerate(_HOLDERS):
        for j in range(kinds):
            before, after, last = (_AROUND[(i + j * k + k) % kinds] for k in (1, 3, 4))
            inner = "".join(_inside(_AROUND[(j + k) % kinds]) for k in (0, 7, 11))
            middle = _body(mark, tag, attributes, inner)
            if j % 3 == 0:
                middle = middle.replace(mark + ">", f"{mark}>{own_header}", 1)
            wrapped = f'<div class="page wrapper container"><div class="row">{middle}{after}</div></div>' if j % 2 else middle + after
            pages.append(f"<html><head><title>Page</title></head><body>{before}{wrapped}{last}</body></html>")
    return pages
