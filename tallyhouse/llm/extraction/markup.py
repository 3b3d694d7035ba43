"""HTML tag categories and attribute patterns used to parse and classify page elements."""

# Block-level elements, grouped by the node kind used as a model feature.
BLOCK_KINDS = {
    "division": "div section center details fieldset hgroup",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "furniture": "nav menu header footer aside form dialog search address",
}

# Void elements have no content. The last two also insert a line break.
VOID_TAGS = "area base col embed img input link meta param source track wbr br hr"
BREAK_TAGS = "br hr"

# Elements whose content is not visible body text.
IGNORED_TAGS = (
    "script style title template noscript noframes iframe object svg canvas audio video "
    "select datalist textarea button"
)

CONTROL_TAGS = "input select textarea button"

# Inline elements whose end tag is ignored inside a block that they did not start in.
FORMATTING_TAGS = "b i u s em strong small big font code span"

# Open blocks that each start tag implicitly closes. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr caption",
    "tbody": "td th tr caption thead tbody",
    "tfoot": "td th tr thead tbody",
}

# Attributes whose values identify an element or its role.
NAMING_ATTRIBUTES = (
    "class id role itemprop aria-label data-testid data-component data-role".split()
)

# Attributes that indicate an ad slot, regardless of their values.
ADVERT_ATTRIBUTES = ("data-ad", "data-ad-client", "data-ad-slot", "data-ad-unit")

# CSS utility classes, where "top" or "bottom" refers to a side of the box rather than the page.
STYLING_NAME_PATTERN = (
    r"(?:margin|padding|border|align|rounded|space|spacing)[-_]{1,2}(?:top|bottom)"
)

# Patterns for tokens in tags and naming attributes, grouped by the page component they suggest.
HINTS = {
    "content": r"article|content\b|\bmain\b|\bpost\b|entry|\bstory|\bbody\b|\btext\b|prose",
    "navigation": r"\bnav|nav\b|menu|crumb|pager|paginat|\btoc\b|\bskip\b|toolbar|\blinks\b",
    "header": r"header|masthead|topbar|\btop\b|\bhead\b|\bhdr\b|\blogo\b|\bbrand",
    "footer": r"footer|\bfoot\b|\bftr\b|contentinfo|colophon|copyright|\blegal\b|bottom|imprint",
    "sidebar": r"aside|\bside|\brail\b|widget|complementary|related|recommend|teaser|popular",
    "notice": r"cookie|consent|gdpr|notice|banner|alert|dialog|modal|popup|overlay|disclaimer",
    "advert": r"\bads?\b|\bad(vert|sby|sense|slot|box|unit)|sponsor|promo",
    "comment": r"comment(?!ary)|\brepl(y|ies)\b|discuss|disqus|\brespon(d|ses?)\b|thread|feedback",
    "sharing": r"\bshar(e|ing)|social|\bfollow|\btags\b|byline|\bmeta\b",
    "form": r"\bform\b|search|login|newsletter|subscri|signup",
}
