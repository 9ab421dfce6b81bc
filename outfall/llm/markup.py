"""Tokenize HTML into a flat sequence of block-level start tags, end tags and text blocks."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

START, END, TEXT = range(3)

# Block tags start a new text block; leaf tags contain a single block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
_LEAF_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}} | dict.fromkeys(
    _LEAF_TAGS, _BLOCK_TAGS - {"button", "select"}
)
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    rf".*?(?:</\1\s*>|\Z)|<(/?)([a-z][\w:-]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s*$|\s*=|\s+[\w-]+=)|display\s*:\s*none""")


class Token(NamedTuple):
    """A start tag, end tag or text block.

    ``role`` is a hash of the token's DOM path and, for text tokens, its content, so identical text under different
    paths gives different tokens. ``value`` is the tag name or the text. ``furniture`` flags boilerplate elements
    and their descendants. ``weight`` is a text token's content length: the number of characters outside links
    and boilerplate.
    """

    kind: int
    role: int
    value: str
    furniture: bool
    weight: int = 0


def tokenize(html: str | None) -> list[Token]:
    """Tokenize an HTML page. Every start token gets a matching end token, even if the end tag is missing."""
    tokenizer = _PageTokenizer()
    parts = _MARKUP.split(html or "")
    tokenizer.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tokenizer.add_tag(tag.lower(), bool(slash), attributes)
        if text:
            tokenizer.add_text(text)
    return tokenizer.finish()


class _PageTokenizer:
    """Incremental tokenizer that tracks emitted tokens, the stack of open elements and the current text buffer."""

    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._open = [Token(START, 0, "", False)]
        self._open_tags = dict.fromkeys(_BLOCK_TAGS, 0)
        self._boxes = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_characters = False, 0

    def add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        self._link_characters += self._in_link * len(self._pieces[-1])

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._start(tag, attributes.lower())
            elif self._open_tags[tag]:
                while self._end() != tag:
                    pass

    def finish(self) -> list[Token]:
        self._end_block()
        while len(self._open) > 1:
            self._end()
        return self._tokens

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].value, ()):
            self._end()
        parent = self._open[-1]
        names = (
            re.findall("[a-z]+", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
            if attributes
            else []
        )
        is_boilerplate = (
            parent.furniture
            or tag in _BOILERPLATE_TAGS
            or (
                (tag == "header" or "header" in names)
                and not self._open_tags["article"]
            )
            or (tag != "main" and _has_boilerplate_name(names))
            or bool(attributes and _HIDDEN.search(attributes))
        )
        role = _hash_role(" ".join(["<", tag, *names]), parent.role)
        if tag in ("div", "td") and not names:
            # Unnamed layout containers can only be distinguished by their order.
            self._boxes[role] += 1
            role = _hash_role(str(self._boxes[role]), role)
        self._open.append(Token(START, role, tag, is_boilerplate))
        self._open_tags[tag] += 1
        self._tokens.append(self._open[-1])

    def _end(self) -> str:
        _, role, tag, is_boilerplate, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._tokens.append(Token(END, role ^ 1, tag, is_boilerplate))
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1]
                weight = (
                    0 if parent.furniture else max(0, len(text) - self._link_characters)
                )
                self._tokens.append(
                    Token(
                        TEXT,
                        _hash_role(f" {text}", parent.role),
                        text,
                        parent.furniture,
                        weight,
                    )
                )
            self._pieces, self._link_characters = [], 0


def _has_boilerplate_name(names: list[str]) -> bool:
    """Check for boilerplate keywords. Names such as ``has-sidebar`` describe the surrounding layout and are exempt."""
    return not _BOILERPLATE_KEYWORDS.isdisjoint(names) and {
        "has",
        "with",
        "no",
    }.isdisjoint(names)


def _hash_role(label: str, parent_hash: int) -> int:
    return xxh3_64_intdigest(label.encode(errors="replace"), parent_hash) >> 1
