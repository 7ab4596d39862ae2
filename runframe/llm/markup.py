"""Parse an HTML page into a tree of layout elements and their text blocks.

Only containers and named blocks become elements. Plain paragraphs, headings and list items belong
to their enclosing element, so pages that differ only in their prose produce the same tree.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Element roles inferred from markup. FURNITURE is definite boilerplate. SUSPECT is likely
# boilerplate, but may also be a wrapper around content.
LAYOUT, PROSE, MAIN, ARTICLE, SUSPECT, FURNITURE = range(6)

# Text block types. A label is a short non-sentence fragment outside lists and tables, or a minor
# heading that links to another page.
PARAGRAPH, HEADING, LABEL = range(3)
_LABEL_CHARS = 60
_LABEL_CONTAINER_KINDS = (
    "article.",
    "div.",
    "footer.",
    "header.",
    "li.",
    "p.",
    "section.",
)

# HTML tags grouped by parsing behavior.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav search".split())
_LAYOUT_TAGS = (
    set("article center div form main section td".split()) | _BOILERPLATE_TAGS
)
_CONTAINER_TAGS = set("dl figure ol table ul".split()) | _LAYOUT_TAGS
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = set(
    "address blockquote br caption dd details dt fieldset figcaption hgroup hr legend li p pre "
    "summary tbody tfoot th thead tr".split()
).union(_CONTAINER_TAGS, _HEADING_TAGS)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in classes, IDs and ARIA roles that commonly indicate boilerplate around an article.
_COMMENT_WORDS = set(
    "comment comments commentlist disqus replies reply respond".split()
)
_SUSPECT_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Names with these words describe a state or a topic, as in "has-sidebar" or "tag-social".
_STATE_WORDS = set("category closed enabled has no open tag with without".split())

_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|itemprop|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Digits between letters indicate an auto-generated name, where keyword matches are coincidental.
_GENERATED_NAME = re.compile(r"(?<![^\W_])[^\W_]*\d[a-zA-Z][^\W_]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """A layout tree node. `parent` indexes `Page.elements`; `kind` is the tag plus its first name.

    `asides.mark_asides` sets `is_signed` and `n_signed`, the maximum number of signed children of
    any one kind.
    """

    parent: int
    kind: str
    role: int
    has_title: bool = False
    link_chars: int = 0
    texts: list[str] = field(default_factory=list)
    is_signed: bool = False
    n_signed: int = 0


class Page(NamedTuple):
    """A parsed page: elements in document order (root first) and (element index, text) blocks."""

    elements: list[Element]
    blocks: list[tuple[int, str]]
    forms: list[int]


def parse_page(markup: str) -> Page:
    """Parse HTML in one pass, tolerating malformed markup. Unclosed elements end with their parent.

    Scripts, styles, controls, comments and hidden elements produce no text. Character references
    are decoded, whitespace is collapsed, and a line break ends a block.
    """
    builder, pos = _PageBuilder(), 0
    while match := _TAG.search(markup, pos):
        if match.start() > pos:
            builder.text(markup[pos : match.start()])
        pos = match.end()
        is_end, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos).start()
    builder.text(markup[pos:])
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    tag: str
    place: int
    is_muted: bool
    in_link: bool
    in_heading: bool


class _PageBuilder:
    def __init__(self):
        self.page = Page([Element(0, "", LAYOUT)], [], [])
        self.stack = [_OpenElement("", 0, False, False, False)]
        self.n_open = Counter()
        self.shared: dict[tuple[int, str], int] = {}
        self.pieces: list[str] = []
        self.link_chars = 0

    def text(self, raw: str) -> None:
        current = self.stack[-1]
        if not current.is_muted:
            self.pieces.append(decoded := html.unescape(raw))
            if current.in_link:
                self.link_chars += len(decoded.strip())

    def end_block(self) -> None:
        if self.pieces:
            if block := " ".join("".join(self.pieces).lstrip("\ufeff").split()):
                element_idx = self.stack[-1].place
                self.page.elements[element_idx].texts.append(block)
                self.page.elements[element_idx].link_chars += self.link_chars
                self.page.blocks.append((element_idx, block))
                self.page.forms.append(self._form(block))
            self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if is_block := tag in _BLOCK_TAGS:
            if not self.stack[-1].is_muted:
                self.end_block()
            if tag != "br":
                self._end_implied(tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        in_article = self.n_open["article"] + self.n_open["main"] > 0
        name, role, is_hidden = _classify_element(tag, attributes, in_article)
        _, element_idx, skip_text, in_link, in_heading = self.stack[-1]
        # Inside code blocks, names such as "comment" are only syntax highlighting classes.
        is_aside = role >= SUSPECT and not (
            is_block or self.n_open["pre"] or self.n_open["code"]
        )
        skip_text = skip_text or is_hidden or is_aside or tag in _NON_TEXT_TAGS
        is_title = tag == "h1" and role == PROSE
        if (
            is_block
            and (name or tag in _CONTAINER_TAGS)
            and not (skip_text or is_title)
        ):
            element_idx = self._element(
                element_idx, f"{tag}.{name}", role, role == PROSE and name != ""
            )
        if tag == "h1":
            self.page.elements[element_idx].has_title = True
        is_link = tag == "a" and "href" in attributes.lower() and not self.n_open["h1"]
        is_link = is_link and not (in_heading and _FRAGMENT_LINK.search(attributes))
        in_heading = tag in _HEADING_TAGS or (in_heading and not is_block)
        self.stack.append(
            _OpenElement(tag, element_idx, skip_text, in_link or is_link, in_heading)
        )
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self.n_open[tag]:
            return
        while True:
            if self.stack[-1].tag in _BLOCK_TAGS:
                # A misnested inline end tag only closes a block whose text is being skipped.
                if tag not in _BLOCK_TAGS and not self.stack[-1].is_muted:
                    return
                self.end_block()
            closed_tag = self.stack.pop().tag
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _form(self, block: str) -> int:
        current = self.stack[-1]
        is_link = 2 * self.link_chars > len(block)
        if current.in_heading:
            return LABEL if is_link and not self.n_open["h2"] else HEADING
        is_name = block.count(" ") < 2 and not self.n_open["p"]
        is_label = (
            len(block) <= _LABEL_CHARS
            and (block[-1] not in ".!?。" or is_name or is_link)
            and self.page.elements[current.place].kind.startswith(
                _LABEL_CONTAINER_KINDS
            )
            and not self.n_open["pre"]
        )
        return LABEL if is_label else PARAGRAPH

    def _element(self, parent: int, kind: str, role: int, is_shared: bool) -> int:
        """Get or create an element and return its index. Same-name sibling paragraphs share one."""
        new_idx = len(self.page.elements)
        if (
            is_shared
            and (shared_idx := self.shared.setdefault((parent, kind), new_idx))
            != new_idx
        ):
            return shared_idx
        self.page.elements.append(Element(parent, kind, role))
        return new_idx

    def _end_implied(self, tag: str) -> None:
        if self.n_open["p"]:
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            closable, boundaries = _IMPLIED_END_TAGS[tag]
            if any(self.n_open[name] for name in closable):
                open_tags = (element.tag for element in reversed(self.stack))
                nearest = next(
                    name for name in open_tags if name in closable or name in boundaries
                )
                if nearest in closable:
                    self.end(nearest)


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, int, bool]:
    """Return an element's first name (numeric IDs stripped), its role, and whether it is hidden."""
    names, words, is_hidden = [], set(), False
    if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
        attr_map = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        # Ignore heading IDs, which repeat the heading text and carry no layout information.
        keys = ("class", "role", "itemprop", *(() if tag in _HEADING_TAGS else ("id",)))
        names = " ".join(attr_map.get(key, "") for key in keys).split()
        for name in names:
            tokens = {
                word.lower()
                for word in _NAME_WORD.findall(_GENERATED_NAME.sub("", name))
            }
            if tokens.isdisjoint(_STATE_WORDS):
                words |= tokens
    in_article = in_article or not words.isdisjoint(
        ("article", "entry", "post", "story")
    )
    if (
        tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    ) or words & _COMMENT_WORDS:
        role = FURNITURE
    elif (
        tag == "form"
        or words & _SUSPECT_WORDS
        or ("header" in words and not in_article)
    ):
        role = SUSPECT
    elif tag == "article" or "articleBody" in names:
        role = ARTICLE
    elif tag == "main" or "main" in names:
        role = MAIN
    else:
        role = LAYOUT if tag in _LAYOUT_TAGS else PROSE
    return re.sub(r"[-_]\d+|\d{3,}", "-", names[0]) if names else "", role, is_hidden
