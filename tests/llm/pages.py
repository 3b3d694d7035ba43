"""Handwritten test pages and their expected article text blocks. All content is fictional."""

import html
import re

TITLE = "The ferry returns"
FIRST_PARAGRAPH = (
    "After three winters in the dry dock, the old ferry crossed the sound again on Monday, "
    "carrying forty passengers, two goats and a brass band."
)
SECOND_PARAGRAPH = (
    "The repairs took longer than planned because the yard had to cast every fitting by hand, "
    "and the drawings had been lost in a flood."
)
THIRD_PARAGRAPH = "It sails twice a day."
ARTICLE = [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

PARAGRAPHS = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
READER_COMMENT = (
    "I crossed on that boat as a child, and I must say that it was never once on time. "
    * 4
)
COOKIE_NOTICE = (
    "We use cookies to measure our audience and to show you offers. Carry on to agree."
)


def embed_in_article(fragment: str, *expected_blocks: str) -> tuple[str, list[str]]:
    """Return a page with `fragment` mid-article, and its text blocks including `expected_blocks`."""
    article = f"<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{fragment}<p>{SECOND_PARAGRAPH}</p></article>"
    page = (
        f"<nav><ul>{NAV_LINKS}</ul></nav>{article}<footer>&copy; Island Post</footer>"
    )
    return page, [TITLE, FIRST_PARAGRAPH, *expected_blocks, SECOND_PARAGRAPH]


PAGES = {
    "semantic tags": (
        f"<header><h1>Island Post</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}"
        f'</article><section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article>'
        f"<article><p>Lovely.</p></article></section></main><aside><h3>About us</h3><p>{COOKIE_NOTICE}"
        "</p></aside><footer><p>&copy; Island Post</p></footer>",
        ARTICLE,
    ),
    "class names": (
        f'<div id="cookieBar">{COOKIE_NOTICE}<button>OK</button></div><div class="page with-sidebar">'
        f'<ul class="topnav">{NAV_LINKS}</ul><div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>'
        f'{COOKIE_NOTICE}</p></div><div class="commentlist"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div>'
        '<div id="foot">Printed on the island since 1902.</div>',
        ARTICLE,
    ),
    "no hints": (
        f'<div class="x1"><ul>{NAV_LINKS}</ul></div><div class="x2">{ARTICLE_HTML}</div><div class="x3">'
        f'<h3>Elsewhere</h3><ul>{NAV_LINKS}</ul></div><div class="x4">&copy; Island Post</div>',
        ARTICLE,
    ),
    "comments without hints": (
        f"<div><ul>{NAV_LINKS}</ul></div><div>{ARTICLE_HTML}</div><div><h3>Your views</h3>"
        + f"<div><b>Reader</b><p>{READER_COMMENT}</p></div>" * 3
        + "</div>",
        ARTICLE,
    ),
    "layout table": (
        f"<table><tr><td colspan=2><a href=/>Island Post</a><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}"
        "<tr><td colspan=2>&copy; 1999</table>",
        ARTICLE,
    ),
    "furniture inside the article": (
        f'<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad">Buy rope, the '
        f"best on the coast.</div><p>{SECOND_PARAGRAPH}</p><aside><p>{COOKIE_NOTICE}</p></aside><p>{THIRD_PARAGRAPH}</p>"
        "<form><p>Get our letter every week.</p><label>Mail <input></label></form>"
        f'<div class="comments"><p>{READER_COMMENT}</p></div><footer>Filed under boats</footer></article>',
        ARTICLE,
    ),
    "a form around everything": (
        f'<form id="f"><div class="menu"><ul>{NAV_LINKS}</ul></div><div id="content">{ARTICLE_HTML}</div>',
        ARTICLE,
    ),
    "paragraphs straight in the body": (
        f"<body><nav><ul>{NAV_LINKS}</ul></nav>{ARTICLE_HTML}<footer>{COOKIE_NOTICE}</footer>",
        ARTICLE,
    ),
    "rich text and broken markup": (
        f"<title>Not this</title><style>p {{}}</style><nav><ul>{NAV_LINKS}</ul></nav><ARTICLE><h1>Fish "
        f'&amp; <i>chi</i>ps&#33;</h1><script>var t = "</p>";</script><p><b>{FIRST_PARAGRAPH}<br><p>One\n\t '
        'two&nbsp;<a href="/x" title="a > b">three</a> &lt;4&gt;<!-- <p>no --><span hidden>no'
        "</span><h2>Fares</h2><ul><li>Adults<li>Goats</ul><table><tr><td>Return<td>5</table>"
        f"<blockquote>{THIRD_PARAGRAPH}</blockquote><pre>a  =\n 1</pre><p>{SECOND_PARAGRAPH}",
        [
            *[
                "Fish & chips!",
                FIRST_PARAGRAPH,
                "One two three <4>",
                "Fares",
                "Adults",
                "Goats",
            ],
            *["Return", "5", THIRD_PARAGRAPH, "a = 1", SECOND_PARAGRAPH],
        ],
    ),
    "a headline that links to its page": (
        f'<nav><ul>{NAV_LINKS}</ul></nav><article><h1><a href="/ferry">{TITLE}</a></h1>{PARAGRAPHS}',
        ARTICLE,
    ),
    "a paragraph that is one link": embed_in_article(
        f'<p><a href="/t">{THIRD_PARAGRAPH}</a></p>', THIRD_PARAGRAPH
    ),
    "headings with their words as anchors": embed_in_article(
        f'<h2 id="related-work">Related work</h2><p>{THIRD_PARAGRAPH}</p>'
        '<h2><span id="Legal_status">Legal status</span></h2>',
        *["Related work", THIRD_PARAGRAPH, "Legal status"],
    ),
    "a coloured comment in code": embed_in_article(
        '<pre><code><span class="token comment"># set sail</span></code></pre>',
        "# set sail",
    ),
    "style sheet helpers": embed_in_article(
        f'<p class="margin-bottom-2">{THIRD_PARAGRAPH}</p><p class="border-top">{THIRD_PARAGRAPH}</p>',
        THIRD_PARAGRAPH,
        THIRD_PARAGRAPH,
    ),
    "unquoted values that end in a slash": embed_in_article(
        f"<aside data-src=/more/><p>{COOKIE_NOTICE}</p></aside><script src=/js/>var a = 1;</script>"
    ),
    "tags that close themselves": embed_in_article(
        '<script src="a.js"/><iframe src="b" /><svg/><div class="ad"/>'
    ),
    "broken markup in a frame": embed_in_article("<iframe src=map><!-- </iframe>"),
    "parts named by data attributes": embed_in_article(
        '<div data-ad-slot="12">Buy rope, the best on the coast.</div>'
        f'<div data-testid="comments"><p>{READER_COMMENT}</p></div>'
    ),
    "plain text": (FIRST_PARAGRAPH, [FIRST_PARAGRAPH]),
    "only furniture": (
        f'<nav><ul>{NAV_LINKS}</ul></nav><div class="ad">{COOKIE_NOTICE}</div><article></article>'
        f"<footer>{COOKIE_NOTICE}</footer>",
        [],
    ),
}


def extract_reference_article(page: str) -> str:
    """Extract the article text, assuming one article element holds it all, with no boilerplate."""
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [
        re.sub("<[^>]*>", "", fragment)
        for fragment in re.split("</?(?:p|h1|br)>", inner_html)
    ]
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )
