"""Parse possibly malformed HTML into a tree of containers and their text blocks.

Paragraphs, headings and list items without a class are treated as content of their container
rather than as separate nodes, so articles of different lengths produce the same tree.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by their role in the tree. All other tags are treated as inline.
_CONTAINER_TAGS = frozenset(
    """address article aside center details dialog div fieldset footer form header main menu nav
    section table td""".split()
)
_PROSE_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre
    summary tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_WRAPPER_TAGS = frozenset("div form section table td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Start tag -> (open tags it implicitly closes, scope tags that prevent this if they lie between).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer menu modal nav navbar navigation
    newsletter notice pagination popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)
_HEADER_WORDS = frozenset(["header", "masthead"])
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?:[^>]*+(?<=/)> | .*?(?:</(?P=raw)\s*>|\Z))
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | !--(?:-?>|.*?(?:-->|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """A container element. `label` is its tag and classes, without digits as those vary by page."""

    label: str
    parent: "Node | None" = None
    tag: str = ""
    is_furniture: bool = False
    has_title: bool = False
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)


@dataclass
class _OpenElement:
    """A parser stack entry: an open element and the state that applies to its text."""

    tag: str
    node: Node
    is_hidden: bool = False
    in_link: bool = False
    in_article: bool = False


class Page:
    """A parsed HTML page.

    `nodes` lists parents before children, and `blocks` holds (node, text) pairs in document order.
    """

    def __init__(self, html: str):
        self.nodes = [Node("")]
        self.blocks: list[tuple[Node, str]] = []
        self._stack = [_OpenElement("", self.nodes[0])]
        self._depths: dict[str, list[int]] = {}
        self._pending: list[str] = []
        position = 1 if html.startswith("\ufeff") else 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif not tag or tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
                continue
            elif match["end"]:
                self._close(tag)
            else:
                self._open(tag, match["attributes"].lower())
        self._add_text(html[position:])
        self._end_block()
        self._clear_wrappers()

    def branches(self, roots: Iterable[Node]) -> set[Node]:
        """Return `roots` and all their descendants."""
        subtree_nodes = set(roots)
        for node in self.nodes:
            if node.parent in subtree_nodes:
                subtree_nodes.add(node)
        return subtree_nodes

    def _add_text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if raw_text and not top.is_hidden:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pending.append(text)
            top.node.link_chars += len(text.strip()) if top.in_link else 0

    def _end_block(self) -> None:
        if self._pending and not self._stack[-1].is_hidden:
            if text := " ".join("".join(self._pending).split()):
                self._stack[-1].node.blocks.append(text)
                self.blocks.append((self._stack[-1].node, text))
            self._pending = []

    def _open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _PROSE_TAGS
        if is_block:
            self._close("p")
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
            for other_tag in tags_to_close:
                if self._depth(other_tag) > max(map(self._depth, scope_tags)):
                    self._close(other_tag)
        elif raw_attributes.endswith("/") and tag != "a":
            return
        top = self._stack[-1]
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_hidden = (
            top.is_hidden
            or tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or (
                "style" in attributes
                and bool(_DISPLAY_NONE_PATTERN.search(attributes["style"]))
            )
        )
        effective_tag = "main" if attributes.get("role") == "main" else tag
        in_article = top.in_article or effective_tag in ("article", "main")
        node = top.node
        if tag in _CONTAINER_TAGS or (
            is_block and attributes.keys() & {"class", "role"}
        ):
            node = _create_node(effective_tag, attributes, node, in_article)
            self.nodes.append(node)
        node.has_title |= tag == "h1"
        self._depths.setdefault(tag, []).append(len(self._stack))
        in_link = top.in_link or (tag == "a" and "href" in attributes)
        self._stack.append(_OpenElement(tag, node, is_hidden, in_link, in_article))

    def _close(self, tag: str) -> None:
        depth = self._depth(tag)
        if tag in _CONTAINER_TAGS or tag in _PROSE_TAGS:
            while depth and len(self._stack) > depth + 1 and self._stack[-1].is_hidden:
                self._depths[self._stack.pop().tag].pop()
            self._end_block()
        elif depth and self._stack[depth].node is not self._stack[-1].node:
            return
        while depth and len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open `tag`, or 0 if none is open."""
        return (self._depths.get(tag) or (0,))[-1]

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on nodes that wrap the main content.

        These hold the main element, an article with a title, or a title and most of the text.
        """
        titled_nodes = set()
        wrapper_nodes = set()
        char_counts = Counter()
        half_page_chars = sum(len(text) for _, text in self.blocks) / 2
        for node in reversed(self.nodes):
            char_counts[node] += sum(map(len, node.blocks))
            char_counts[node.parent] += char_counts[node]
            if node.has_title or node in titled_nodes:
                titled_nodes |= {node, node.parent}
            is_body = node.tag == "article" or (
                node.tag in _WRAPPER_TAGS and char_counts[node] > half_page_chars
            )
            if (
                node in wrapper_nodes
                or node.tag == "main"
                or (is_body and node in titled_nodes)
            ):
                wrapper_nodes.add(node.parent)
                node.is_furniture = False


def _create_node(
    tag: str, attributes: dict[str, str], parent: Node, in_article: bool
) -> Node:
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    names = [
        n
        for n in re.sub(r"\d+", "", attribute_text).split()
        if not n.startswith(_STATE_PREFIXES)
    ]
    words = {tag, *re.findall(r"[a-z]+", " ".join(names))}
    is_site_header = words & _HEADER_WORDS and not (
        in_article or words & _ARTICLE_WORDS
    )
    is_boilerplate = bool(
        tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_site_header
    )
    node = Node(" ".join([tag, *sorted(names)]), parent, tag, is_boilerplate)
    parent.children.append(node)
    return node
