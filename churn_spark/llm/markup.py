"""Lenient HTML tokenizer that produces a flat sequence of tags and text runs, each with its element context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Elements grouped by their role in the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th "
    "thead tr ul".split()
)
_BODY_TEXT_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript select svg template".split()
)
_CONTENT_INDICATOR_TAGS = ("main", "h1", "article")
# Maps a start tag to the elements it implicitly closes when one is its direct parent. Any block closes a paragraph.
_IMPLICIT_CLOSE_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Class, id and role keywords that indicate boilerplate, and qualifiers that cancel a match (as in "has-sidebar").
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar".split()
)
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_NAMES = frozenset("article content entry post section story".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])(?:{_ATTRIBUTES}(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class ElementContext(NamedTuple):
    """Context of an open element. ``block`` is the nearest block element: either itself or an ancestor.

    ``landmark`` is the id of the outermost enclosing article, otherwise of the main element, or 0 if there is
    neither. ``is_furniture`` flags boilerplate.
    """

    name: str = ""
    block: str = ""
    is_furniture: bool = False
    is_link: bool = False
    landmark: int = 0
    in_article: bool = False


@dataclass(slots=True)
class Token:
    """A tag, whose ``text`` is a space if it separates blocks, or a decoded text run, whose ``kind`` is "text"."""

    kind: str
    text: str
    words: int
    place: ElementContext


def _has_boilerplate_name(names: str, in_landmark: bool) -> bool:
    for name in names.split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        is_page_header = (
            parts[-1:] == ["header"]
            and _ARTICLE_NAMES.isdisjoint(parts)
            and not in_landmark
        )
        if _QUALIFIERS.isdisjoint(parts) and (
            is_page_header or not _BOILERPLATE_NAMES.isdisjoint(parts)
        ):
            return True
    return False


def element_kind(name: str) -> str:
    return (
        "inline"
        if name in _INLINE_TAGS
        else "prose" if name in _PROSE_TAGS else "layout"
    )


def _build_element_context(
    parent: ElementContext,
    name: str,
    attribute_text: str,
    element_id: int,
    use_name_heuristics: bool,
) -> ElementContext:
    is_boilerplate = parent.is_furniture or (name == "header" and not parent.landmark)
    is_boilerplate |= name in _BOILERPLATE_TAGS and (
        use_name_heuristics or name != "form"
    )
    is_main = name == "main"
    if attribute_text and not is_boilerplate and name not in ("html", "body"):
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attribute_text)
        }
        names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = is_hidden or (
            use_name_heuristics and _has_boilerplate_name(names, bool(parent.landmark))
        )
        is_main |= attributes.get("role") == "main"
    return ElementContext(
        name,
        parent.block if name in _INLINE_TAGS else name,
        is_boilerplate,
        parent.is_link or name == "a",
        (
            element_id
            if (is_main or name == "article") and not parent.in_article
            else parent.landmark
        ),
        parent.in_article or name == "article",
    )


class _HtmlTokenizer:
    """Tokenizer that keeps a stack of open elements, auto-closing unclosed ones and ignoring unmatched end tags."""

    def __init__(self, wrapper_ids: frozenset[int]):
        self.tokens: list[Token] = []
        self.wrappers_of: dict[str, frozenset[int]] = {}
        self._wrappers = wrapper_ids
        self._open = [ElementContext()]
        self._opened_at = [0]
        self._depths = Counter()

    def _close(self) -> ElementContext:
        self._depths[self._open[-1].name] -= 1
        self._opened_at.pop()
        return self._open.pop()

    def _close_through(self, name: str) -> ElementContext:
        while (context := self._close()).name != name:
            pass
        return context

    def _add_tag(self, name: str, context: ElementContext) -> None:
        self.tokens.append(
            Token(element_kind(name), "" if name in _INLINE_TAGS else " ", 0, context)
        )

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        if text:
            self.tokens.append(Token("text", text, len(text.split()), self._open[-1]))

    def start_tag(self, name: str, attributes: str, element_id: int) -> None:
        if (
            self._depths["p"]
            and name not in _INLINE_TAGS
            and name not in _VOID_TAGS
            and name not in _BOILERPLATE_TAGS
        ):
            self._close_through("p")
        if self._open[-1].name in _IMPLICIT_CLOSE_TAGS.get(name, ()):
            self._close()
        context = _build_element_context(
            self._open[-1],
            name,
            attributes,
            element_id,
            element_id not in self._wrappers,
        )
        self._add_tag(name, context)
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            self._open.append(context)
            self._opened_at.append(element_id)
            self._depths[name] += 1
        if name in _CONTENT_INDICATOR_TAGS and name not in self.wrappers_of:
            self.wrappers_of[name] = frozenset(self._opened_at)

    def end_tag(self, name: str) -> None:
        self._add_tag(
            name, self._close_through(name) if self._depths[name] else self._open[-1]
        )

    def read(self, html: str) -> list[Token]:
        offset = 0
        for element_id, match in enumerate(_MARKUP.finditer(html), 1):
            self.text(html[offset : match.start()])
            offset = match.end()
            if match["slash"]:
                self.end_tag(match["name"].lower())
            elif match["name"]:
                self.start_tag(match["name"].lower(), match["attributes"], element_id)
        self.text(html[offset:])
        return self.tokens


def _classify_blocks(tokens: list[Token]) -> None:
    """Mark link-only blocks (menu entries) as boilerplate, and layout elements that directly contain text as "box"."""
    boundaries = [
        index for index, token in enumerate(tokens) if token.kind in ("prose", "layout")
    ]
    for start, end in pairwise(boundaries):
        text_contexts = [
            token.place
            for token in tokens[start:end]
            if token.words and any(map(str.isalnum, token.text))
        ]
        if (
            not text_contexts
            or text_contexts[0].is_furniture
            or text_contexts[0].block in _BODY_TEXT_TAGS
        ):
            continue
        block_tags = [
            tag
            for tag in (tokens[start], tokens[end])
            if tag.place.name == text_contexts[0].block
        ]
        if all(context.is_link for context in text_contexts):
            for token in [*block_tags, *tokens[start + 1 : end]]:
                token.place = token.place._replace(is_furniture=True)
        elif element_kind(text_contexts[0].block) == "layout":
            for tag in block_tags:
                tag.kind = "box"


def tokenize(html: str | None) -> list[Token]:
    """Return a page's tags and text in document order, excluding comments, scripts, styles and the title.

    If there are no paragraphs and almost no words outside the boilerplate, the page is parsed again with name
    heuristics disabled for the elements wrapping its content, since some sites wrap the whole page in a form or
    in a container with a boilerplate-like name.
    """
    html = (html or "").removeprefix("\N{BYTE ORDER MARK}")
    tokenizer = _HtmlTokenizer(frozenset())
    tokens = tokenizer.read(html)
    content_tokens = [
        token for token in tokens if token.words and not token.place.is_furniture
    ]
    is_mostly_boilerplate = 20 * sum(token.words for token in content_tokens) < sum(
        token.words for token in tokens
    )
    if (
        tokenizer.wrappers_of
        and is_mostly_boilerplate
        and not any(token.place.block == "p" for token in content_tokens)
    ):
        tokens = _HtmlTokenizer(
            tokenizer.wrappers_of[
                min(tokenizer.wrappers_of, key=_CONTENT_INDICATOR_TAGS.index)
            ]
        ).read(html)
    _classify_blocks(tokens)
    return tokens


def find_main_landmark(tokens: list[Token]) -> int:
    """Return the id of the article or main element with the most words, not counting links or boilerplate.

    Returns 0 if no landmark has at least a fifth as many words as the content outside all landmarks.
    """
    word_counts = Counter()
    for token in tokens:
        if token.words and not token.place.is_furniture and not token.place.is_link:
            word_counts[token.place.landmark] += token.words
    outside_count = word_counts.pop(0, 0)
    return next(
        (
            landmark
            for landmark, count in word_counts.most_common(1)
            if 5 * count >= outside_count
        ),
        0,
    )


def visible_text(tokens: list[Token]) -> str:
    """Join the tokens' text, excluding boilerplate and collapsing whitespace to single spaces."""
    return " ".join(
        "".join(
            token.text
            for token in tokens
            if not (token.words and token.place.is_furniture)
        ).split()
    )
