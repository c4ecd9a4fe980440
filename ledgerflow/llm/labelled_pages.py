"""Small labelled pages that the main-text model is trained on.

Invented layouts in the forms that sites commonly use: with and without
sectioning elements, with class names or bare, with the parts that surround an
article. ``data-wanted`` marks the main text and exceptions inside it.
"""

from __future__ import annotations

from itertools import product

_SENTENCE = "The committee met on Tuesday and agreed to publish its findings before the summer, after a long debate about costs."
_WORDS = ("Home", "News", "About us", "Contact", "Archive", "Sport")


def _paragraphs(n: int) -> str:
    short = "<p>It took an hour.</p>"
    return short + "".join(f"<p>{_SENTENCE} {_SENTENCE if i % 2 else ''}</p>" for i in range(n)) + "<p>So it <a href='/x'>ended</a>.</p>"


def _links(n: int) -> str:
    return "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in _WORDS[:n])


_MAIN = (
    "<article data-wanted='yes'><h1>Findings before summer</h1>{text}</article>",
    "<article data-wanted='yes'><h1>Costs</h1><p>Short.</p></article>",
    "<article data-wanted='yes'>{text}</article>",
    "<article data-wanted='yes'><header><h1>Findings</h1></header>{text}<ul><li>One point of the debate</li><li>Another point</li></ul>"
    "<aside data-wanted='no'>Read more: a related story</aside>{text}</article>",
    "<main><h1 data-wanted='yes'>Findings</h1><section data-wanted='yes'><h2>Debate</h2>{text}</section></main>",
    "<main><div class='content' data-wanted='yes'><h1>Findings</h1>{text}<blockquote>We will publish.</blockquote></div></main>",
    "<div class='post entry-content' data-wanted='yes'><h2>Findings</h2>{text}<table><tr><td>Cost</td><td>12</td></tr></table>"
    "<div class='ad' data-wanted='no'>Buy two, get one free.</div>{text}</div>",
    "<div class='hentry post' data-wanted='yes'><h2 class='entry-title'>Findings</h2><div class='entry-summary'>{text}</div></div>",
    "<div><div data-wanted='yes'><h1>Findings</h1>{text}<figure><img src='a'><figcaption>The committee</figcaption></figure></div></div>",
    "<table><tr><td><a href='/n'>News</a> <a href='/s'>Sport</a><ul>{links}</ul></td><td data-wanted='yes'><h1>Findings</h1>{text}</td></tr></table>",
    "<article data-wanted='yes'><h1>Findings</h1><figure><img src='a'><figcaption>The committee on Tuesday</figcaption></figure>{text}"
    "<button data-wanted='no'>Save for later</button></article>",
    "<div id='article-body' data-wanted='yes'><h1>Findings</h1>{text}<div class='share' data-wanted='no'><a href='/s'>Share</a></div></div>",
)
_BEFORE = (
    "<nav><ul>{links}</ul></nav><div class='ad'>Great offers this week on garden chairs and tables.</div>",
    "<header><h2>The Daily Example</h2><p>News since 1901</p></header><div class='menu navigation'><ul>{links}</ul></div>",
    "<div class='cookie-notice banner'><p>We use cookies to make this site work. Read our policy.</p></div><nav>{links}</nav>",
    "<dialog open><p>We use cookies. {sentence}</p><button>Accept</button></dialog><table><tr><td><a href='/'>Home</a></td></tr></table>",
    "<div class='advert sponsored promo'><p>{sentence}</p></div><form><p>Search this site</p><input name='q'></form>",
)
_AFTER = (
    "<footer>&copy; The Daily Example. {sentence}</footer>",
    "<section class='comments' id='comments'><h3>Comments</h3><div class='comment'><p>{sentence}</p></div><p>I agree.</p></section>"
    "<footer><p>All rights reserved.</p></footer>",
    "<aside class='sidebar related'><h3>Most read</h3><ul>{links}</ul><p>{sentence}</p></aside><div class='footer'>Imprint</div>",
    "<div class='widget popular'><h3>Popular posts</h3><ul>{links}</ul></div><div class='widget'><p>{sentence}</p></div>",
    "<form class='newsletter subscribe'><p>Get our newsletter every week.</p></form><div id='footer' class='legal copyright'>{sentence}</div>",
)
_AROUND = (
    "<html><head><title>t</title></head><body>{body}</body></html>",
    "<html><body><div class='page'><div>{body}</div></div></body></html>",
    "{body}",
    "<body><div>{body}</div>",
    "<html><head><title>t</title></head><body class='single'>{body}</body></html>",
)


def labelled_pages() -> list[str]:
    pages = []
    for i, (main, before, after) in enumerate(product(_MAIN, _BEFORE, _AFTER)):
        body = (before + main + after).format(text=_paragraphs(1 + i % 3), links=_links(3 + i % 4), sentence=_SENTENCE)
        pages.append(_AROUND[i % len(_AROUND)].format(body=body))
    return pages
