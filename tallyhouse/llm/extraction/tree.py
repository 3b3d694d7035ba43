"""Parse HTML pages, including malformed ones, into trees of block elements with text runs as leaves.

Markup is tokenized with a single regex in linear time. Python's built-in HTML parser fails on some
malformed pages and takes quadratic time on others.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.extraction import markup

KINDS = ("run", *markup.BLOCK_KINDS)

_KIND_BY_TAG = {
    tag: KINDS.index(kind)
    for kind, tags in markup.BLOCK_KINDS.items()
    for tag in tags.split()
}
_RUN = KINDS.index("run")
_DIVISION = KINDS.index("division")
_VOID_TAGS = frozenset(markup.VOID_TAGS.split())
_BREAK_TAGS = frozenset(markup.BREAK_TAGS.split())
_IGNORED_TAGS = frozenset(markup.IGNORED_TAGS.split())
_CONTROL_TAGS = frozenset(markup.CONTROL_TAGS.split())
_FORMATTING_TAGS = frozenset(markup.FORMATTING_TAGS.split())
_HEADING_TAGS = frozenset({"h1", *markup.BLOCK_KINDS["heading"].split()})
_IMPLIED_END_TAGS = {
    tag: {"p", *closed.split()} for tag, closed in markup.IMPLIED_END_TAGS.items()
}

# These tags are represented by the page's root node.
_PAGE_TAGS = frozenset({"html", "head", "body"})

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<raw> script|style|title|textarea|iframe|noembed|noframes )
             (?=[\s>]) [^>]*+ (?<!["'\s]/)>
             .*? (?: </ (?P=raw) \b [^>]*+ >? | \Z )
           | (?P<slash> /? ) (?P<tag> [a-z] [^\s/>]*+ )
             (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) >?
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STYLING = re.compile(markup.STYLING_NAME_PATTERN)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Forest:
    """The nodes of a batch of pages in document order. Elements without text are omitted.

    Attributes:
        roots: Index of each page's root node, which is its own parent.
        ends: Exclusive end index of each node's subtree.
        kinds: Indexes into `KINDS`.
        hints: Bitmask of the `markup.HINTS` groups that the node's names match.
        link_chars: Number of characters in a text run that are inside links.
        controls: Number of form controls directly inside an element.
        texts: Whitespace-normalized text of a run; empty for an element.
    """

    roots: np.ndarray
    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    texts: list[str]


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse each page into a tree. An empty page still gets a root node."""
    builder = _ForestBuilder()
    roots = [builder.add_page(html) for html in pages]
    columns = np.array(builder.nodes, np.int64).reshape(-1, 6).T
    return Forest(np.array(roots), *np.ascontiguousarray(columns), builder.texts)


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash, excluding one in a value like ``src=/news/``."""
    if not attributes.endswith("/"):
        return False
    last_token = attributes.rsplit(None, 1)[-1]
    return "=" not in last_token or last_token[-2] in "\"'"


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state that its text inherits."""

    tag: str
    block: int
    block_level: int
    is_silent: bool
    in_link: bool
    inline_hints: int


class _ForestBuilder:
    """Builds `Forest` nodes as ``[parent, end, kind, hints, link_chars, controls]`` lists."""

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.stack: list[_OpenElement] = []
        self.levels: dict[str, list[int]] = defaultdict(list)
        self.known_hints: dict[str, int] = {}
        self.pieces: list[str] = []
        self.link_chars, self.run_hints = 0, -1

    def add_page(self, html: str) -> int:
        root = self._add_node(len(self.nodes), _DIVISION, 0)
        self._push(_OpenElement("", root, 0, False, False, 0))
        html = _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
        offset = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[offset : match.start()])
            offset = match.end()
            if match["tag"]:
                tag = match["tag"].lower()
                attributes = match["attributes"]
                if not match["slash"]:
                    self._start(tag, attributes)
                if (
                    match["slash"]
                    or _is_self_closing(attributes)
                    and tag not in ("a", "br")
                ):
                    self._end(tag)
        self._add_text(html[offset:])
        self._end_from(0)
        return root

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self.nodes[self.stack[-1].block][5] += 1
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            if tag in _BREAK_TAGS and not self.stack[-1].is_silent:
                self._end_run()
            return
        if tag in _KIND_BY_TAG:
            self._end_implied(tag)
        hints, is_hidden = self._read_names(tag, attributes)
        _, block, level, is_silent, in_link, inline_hints = self.stack[-1]
        is_silent = is_silent or is_hidden or tag in _IGNORED_TAGS
        if tag in _KIND_BY_TAG or hints and "-" in tag:
            if not is_silent:
                self._end_run()
            block = self._add_node(
                block, _KIND_BY_TAG.get(tag, _DIVISION), hints | inline_hints
            )
            level, hints, inline_hints = len(self.stack), 0, 0
        in_link = in_link or tag == "a" and "href" in attributes.lower()
        self._push(
            _OpenElement(tag, block, level, is_silent, in_link, inline_hints | hints)
        )

    def _end(self, tag: str) -> None:
        if levels := self.levels.get(tag):
            if tag not in _FORMATTING_TAGS or levels[-1] > self.stack[-1].block_level:
                self._end_from(levels[-1])
        elif tag in ("p", "br") and not self.stack[-1].is_silent:
            self._end_run()

    def _add_text(self, raw_text: str) -> None:
        parent = self.stack[-1]
        if not raw_text or parent.is_silent:
            return
        text = unescape(raw_text)
        self.pieces.append(text)
        if not text.isspace():
            self.run_hints &= parent.inline_hints
            if parent.in_link:
                self.link_chars += len(text.strip())

    def _read_names(self, tag: str, attributes: str) -> tuple[int, bool]:
        """Return the element's hint bitmask and whether it is hidden."""
        names, is_hidden = tag, False
        if attributes:
            values = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join([tag, *self._part_names(tag, values)])
            is_hidden = "hidden" in values or bool(
                _INVISIBLE_STYLE.search(values.get("style", ""))
            )
        if names not in self.known_hints:
            tokens = " ".join(_NAME_TOKEN.findall(_STYLING.sub(" ", names))).lower()
            matches = [re.search(pattern, tokens) for pattern in markup.HINTS.values()]
            self.known_hints[names] = sum(
                1 << bit for bit, match in enumerate(matches) if match
            )
        return self.known_hints[names], is_hidden

    def _part_names(self, tag: str, values: dict[str, str]) -> list[str]:
        """Return the names that describe an element's role in the page rather than its content.

        Heading ids are skipped because they repeat the heading text, and classes inside code
        because they are used for syntax highlighting.
        """
        if tag not in _KIND_BY_TAG and (
            self.levels.get("pre") or self.levels.get("code")
        ):
            return []
        block_tag = (
            tag if tag in _KIND_BY_TAG else self.stack[self.stack[-1].block_level].tag
        )
        excluded = "id" if block_tag in _HEADING_TAGS else None
        attrs = [
            name
            for name in markup.NAMING_ATTRIBUTES
            if name in values and name != excluded
        ]
        return [
            *map(values.get, attrs),
            *(n for n in markup.ADVERT_ATTRIBUTES if n in values),
        ]

    def _push(self, element: _OpenElement) -> None:
        self.levels[element.tag].append(len(self.stack))
        self.stack.append(element)

    def _end_implied(self, start_tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(start_tag, ("p",))
        while (block := self.stack[self.stack[-1].block_level]).tag in tags_to_close:
            if block.is_silent != self.stack[-1].is_silent:
                break
            self._end_from(block.block_level)

    def _end_from(self, level: int) -> None:
        """Close the element at this stack level and all of its open descendants."""
        while len(self.stack) > level:
            tag, block, block_level, is_silent, *_ = self.stack[-1]
            if block_level == len(self.stack) - 1:
                if not is_silent:
                    self._end_run()
                self.nodes[block][1] = len(self.nodes)
                if block == len(self.nodes) - 1 and block_level:
                    del self.nodes[block], self.texts[block]
            self.stack.pop()
            self.levels[tag].pop()

    def _end_run(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            link_chars = min(self.link_chars, len(text))
            self._add_node(self.stack[-1].block, _RUN, self.run_hints, link_chars, text)
        self.pieces, self.link_chars, self.run_hints = [], 0, -1

    def _add_node(
        self, parent: int, kind: int, hints: int, link_chars: int = 0, text: str = ""
    ) -> int:
        self.nodes.append([parent, len(self.nodes) + 1, kind, hints, link_chars, 0])
        self.texts.append(text)
        return len(self.nodes) - 1
