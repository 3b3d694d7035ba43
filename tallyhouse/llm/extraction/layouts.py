"""Generate synthetic training pages with known main text, for crawls that have no labels.

Each page randomly combines common site components, with or without semantic tags and with
descriptive, uninformative or misleading class names. Articles range from one line to many sections.
The words are random letters, since the model only uses structural features.
"""

import random
import string
from itertools import batched

# Each page component's semantic tag, if any, and its common class names.
_PARTS = {
    "wrapper": (
        None,
        "wrapper page container row layout col-8 site has-sidebar page-top nav-open",
    ),
    "main": ("main", "main content main-content primary page-content"),
    "article": ("article", "post entry story article content text hentry"),
    "body": (None, "entry-content article-body post-text prose story-body section"),
    "title": ("header", "entry-header article-head post-title headline"),
    "header": ("header", "header site-header masthead topbar top"),
    "navigation": (
        "nav",
        "nav navbar menu main-menu breadcrumbs pagination post-navigation",
    ),
    "footer": ("footer", "footer site-footer colophon legal bottom entry-footer"),
    "sidebar": (
        "aside",
        "sidebar widget related related-posts recommended side right-rail",
    ),
    "teaser": ("article", "teaser card item post"),
    "notice": (None, "cookie-banner consent notice alert modal disclaimer"),
    "advert": (None, "ad ads advert ad-slot sponsored promo article-ad"),
    "comments": (
        None,
        "comments comment-list discussion responses post-comments replies",
    ),
    "comment": ("article", "comment reply comment-body item post"),
    "sharing": (None, "share social-links tags post-meta byline"),
    "form": ("form", "newsletter search-form login subscribe"),
}

# Every Nth page is a fragment with no surrounding site layout.
_FRAGMENT_INTERVAL = 25


def composed_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    html = generator.page() if seed % _FRAGMENT_INTERVAL else generator.fragment()
    return html, "\n".join(generator.main_text)


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_text: list[str] = []
        self.tagging = self.choice([0, 0, 0.6, 1, 1])
        self.naming = self.choice([0, 0.3, 0.8, 1])
        self.wordiness = self.choice([5, 15, 30, 50, 80, 150])
        self.punctuation = self.choice([0, 0.6, 1, 1, 1])
        self.paragraph_tag = self.choice(["p"] * 8 + ["div", "br"])
        self.richness = self.choice([0, 0, 0.15, 0.4])
        self.clutter = self.choice([0, 0, 0.1, 0.3])

    def page(self) -> str:
        column = (
            self.maybe(0.2, self.navigation)
            + self.maybe(0.3, self.advert)
            + self.article()
        )
        column += self.some(
            0.3, self.sharing, self.sidebar, self.advert, self.form, self.notice
        )
        column += self.maybe(0.45, self.comments)
        columns = [self.wrapped(0.5, "main", column), self.maybe(0.5, self.sidebar)]
        self.shuffle(columns)
        if not self.tagging and self.chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = self.some(0.6, self.header, self.navigation)
        top += self.some(0.3, self.notice, self.advert)
        bottom = self.maybe(0.85, self.footer) + self.maybe(0.2, self.notice)
        page = top + self.wrapped(0.4, "wrapper", "".join(columns)) + bottom
        page = self.wrapped(0.2, "wrapper", self.wrapped(0.3, "wrapper", page))
        return self.wrapped(0.04, "form", page)

    def fragment(self) -> str:
        """Generate a standalone article, or text with little or no markup."""
        if self.chance(0.5):
            return self.article()
        self.main_text.append(self.prose(self.wordiness))
        return self.choice(["{}", "{}", "<p>{}</p>"]).format(self.main_text[0])

    def article(self) -> str:
        tag = self.choice(["h1"] * 8 + ["h2", None])
        title = (
            self.block(tag, self.words(1, 12), linked=self.chance(0.15)) if tag else ""
        )
        title = self.wrapped(
            0.2, "title", title + self.maybe(self.clutter, self.byline)
        )
        sections = []
        for _ in range(self.choice([1, 1, 1, 2, 4])):
            parts = [self.paragraph()]
            for _ in range(self.choice([0, 1, 2, 3, 5, 8, 20])):
                parts.append(self.maybe(self.clutter / 2, self.interruption))
                parts.append(
                    self.rich_block()
                    if self.chance(self.richness)
                    else self.paragraph()
                )
            sections.append("".join(parts))
        if len(sections) > 1 or self.chance(0.3):
            sections = [
                self.box("body", s) + self.maybe(0.3, self.interruption)
                for s in sections
            ]
        ending = self.maybe(self.clutter, self.interruption)
        ending += self.maybe(self.clutter, lambda: self.comments(marked=True))
        ending += self.maybe(self.clutter, lambda: self.footer(marked=True))
        if self.chance(0.08):
            return title + self.box("article", "".join(sections) + ending)
        return self.wrapped(0.92, "article", title + "".join(sections) + ending)

    def paragraph(self) -> str:
        words = self.prose(self.wordiness).split()
        self.main_text.append(" ".join(words))
        if self.chance(self.richness):
            num_link_words = self.randint(1, max(1, len(words) * 2 // 3))
            if self.paragraph_tag == "p" and len(words) < 20 and self.chance(0.4):
                num_link_words = len(words)
            words[:num_link_words] = [self.link(" ".join(words[:num_link_words]))]
        tag, inner = self.paragraph_tag, " ".join(words)
        return f"{inner}<br><br>" if tag == "br" else f"<{tag}>{inner}</{tag}>"

    def rich_block(self) -> str:
        count = self.randint(2, 6)
        match self.choice(
            ["h2", "h2", "ul", "table", "blockquote", "pre", "figure", "div"]
        ):
            case "h2":
                heading = self.block("h2", self.words(1, 7), linked=self.chance(0.2))
                return heading + self.paragraph()
            case "ul":
                return f"<ul>{''.join(self.block('li', self.prose(7)) for _ in range(count))}</ul>"
            case "table":
                cells = [self.block("td", self.words(1, 3)) for _ in range(3 * count)]
                rows = map("".join, batched(cells, 3))
                return f"<table><tr>{'<tr>'.join(rows)}</table>"
            case "figure":
                return (
                    f"<figure><img>{self.block('figcaption', self.prose(8))}</figure>"
                )
            case tag if self.chance(0.5):
                return f"<{tag}>{self.block('p', self.prose(25))}</{tag}>"
            case tag:
                return self.block(tag, self.prose(25))

    def interruption(self) -> str:
        """Generate in-article boilerplate. Unless it is all links, only markup identifies it."""
        builder = self.choice(
            [self.advert, self.advert, self.notice, self.sidebar, self.form]
        )
        return self.sharing() if self.chance(0.3) else builder(marked=True)

    def header(self) -> str:
        tag = self.choice(["h1", "h2", "div", "p"])
        name = self.words(1, 3)
        brand = f"<{tag}>{self.choice([name, self.link(name)])}</{tag}>"
        return self.box(
            "header", brand + self.some(0.4, self.navigation, self.form, self.blurb)
        )

    def navigation(self) -> str:
        return self.box("navigation", self.links(2))

    def footer(self, marked: bool = False) -> str:
        legal_text = self.choice(["© ", "© ", ""]) + self.prose(
            self.choice([6, 15, 50])
        )
        inner = self.choice([legal_text, f"<p>{legal_text}</p>"])
        return self.box(
            "footer", inner + self.some(0.3, self.navigation, self.blurb), marked
        )

    def sidebar(self, marked: bool = False) -> str:
        def teasers() -> str:
            items = [
                f"<h3>{self.link(self.words(3, 9))}</h3>{self.blurb()}"
                for _ in range(3)
            ]
            return self.repeated("teaser", items)

        inner = self.some(
            0.4, teasers, self.blurb, self.blurb, self.advert, lambda: self.links(9)
        )
        return self.box(
            "sidebar", self.maybe(0.6, self.label) + (inner or self.links(9)), marked
        )

    def notice(self, marked: bool = False) -> str:
        action = self.choice(
            ["", "<button>OK</button>", " " + self.link(self.words(1, 3))]
        )
        return self.box(
            "notice", self.choice([self.prose(25), self.blurb()]) + action, marked
        )

    def advert(self, marked: bool = False) -> str:
        variants = [
            self.prose(12),
            self.prose(30),
            self.blurb(),
            self.link(self.prose(8)),
        ]
        return self.box("advert", self.choice(variants), marked or self.chance(0.4))

    def sharing(self) -> str:
        return self.box(
            "sharing", self.maybe(0.3, self.label) + self.links(self.choice([2, 8]))
        )

    def byline(self) -> str:
        return self.box("sharing", self.words(2, 8), marked=True)

    def form(self, marked: bool = False) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>Go</button>"
        return self.box("form", self.some(0.5, self.label, self.blurb) + fields, marked)

    def comments(self, marked: bool = False) -> str:
        templates = [
            "<div>{}</div>",
            "<b>{}</b> ",
            "<h4>{}</h4>",
            "<p>{}</p>",
            self.link("{}"),
        ]
        author = self.choice(templates)
        if self.chance(0.2):
            author, marked = "", True
        length = self.choice([10, 30, 80, 150])
        body = self.choice(["<p>{}</p>", "<p>{}</p>", "{}"])
        items = [
            author.format(self.words(1, 4)) + body.format(self.prose(length))
            for _ in range(self.choice([1, 2, 3, 5, 12]))
        ]
        thread = self.repeated("comment", items)
        if self.chance(0.25):
            thread = f"<ol><li>{'<li>'.join(items)}</ol>"
        inner = self.maybe(0.6, self.label) + thread + self.maybe(0.3, self.form)
        return self.box("comments", inner, marked)

    def box(self, component: str, inner: str, marked: bool = False) -> str:
        """Wrap a component in this page's style. `marked` guarantees a semantic tag or class."""
        semantic_tag, class_names = _PARTS[component]
        use_semantic_tag = semantic_tag and self.chance(self.tagging)
        tag = (
            semantic_tag if use_semantic_tag else self.choice(["div"] * 4 + ["section"])
        )
        use_class = self.chance(self.naming) or marked and not use_semantic_tag
        if use_class and "<" not in inner and self.chance(0.3):
            tag = "p"
        class_name = self.choice(class_names.split()) if use_class else ""
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def wrapped(self, probability: float, component: str, inner: str) -> str:
        return self.box(component, inner) if self.chance(probability) else inner

    def repeated(self, component: str, items: list[str]) -> str:
        template = self.box(component, "<>")
        return "".join(template.replace("<>", item) for item in items)

    def block(self, tag: str, text: str, linked: bool = False) -> str:
        self.main_text.append(text)
        return f"<{tag}>{self.link(text) if linked else text}</{tag}>"

    def links(self, max_words: int) -> str:
        links = [self.link(self.words(1, max_words)) for _ in range(self.randint(2, 8))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def label(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def blurb(self) -> str:
        return f"<p>{self.prose(self.choice([8, 20, 50]))}</p>"

    def prose(self, median_words: int) -> str:
        count = 1 + int(median_words * self.lognormvariate(0, 0.7))
        return self.words(count, count) + "." * self.chance(self.punctuation)

    def words(self, min_words: int, max_words: int) -> str:
        word = "".join(self.choices(string.ascii_lowercase, k=self.randint(4, 7)))
        return " ".join([word] * self.randint(min_words, max_words))

    def some(self, probability: float, *builders) -> str:
        return "".join(
            self.maybe(probability, b) for b in self.sample(builders, len(builders))
        )

    def maybe(self, probability: float, builder) -> str:
        return builder() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random() < probability
