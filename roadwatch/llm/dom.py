"""A small document tree for web pages, with the measures the extractor judges its nodes by."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark math menclose mfrac mi "
                   "mn mo mover mrow ms msqrt msub msubsup msup mtext munder nobr output picture q rb rp rt rtc ruby s samp "
                   "semantics small span strike strong sub sup time tt u var wbr".split())
#: Not text to read: neither kept nor counted, and no end of a line.
HIDDEN = frozenset("annotation annotation-xml audio button canvas datalist head iframe noscript object script select style svg "
                   "template textarea title video".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that cannot stand in a paragraph and so end it.
_ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table td th tr ul".split())
#: An open element of the first kind ends where one of the second begins.
_ENDS = {"p": _ENDS_P, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
         "th": {"td", "th", "tr"}}
_ENDED_BY = {tag: tuple(ended for ended, by in _ENDS.items() if tag in by) for tag in _ENDS_P}
#: Elements that an implied end never reaches beyond.
_WALLS = frozenset("article aside body dl div footer header main nav ol section table ul".split())

#: Kinds of element that mean something for the main text.
TAG_KINDS = ("article main", "nav menu", "header", "footer", "aside", "form button select textarea fieldset label",
             "h1 h2 h3 h4 h5 h6", "p blockquote pre", "ul ol dl", "li dt dd", "table tbody tr td th", "div section",
             "figure figcaption")
_KIND = {tag: i for i, tags in enumerate(TAG_KINDS) for tag in tags.split()}
#: Parts of class, id and role values that usually mark page furniture, or the text itself.
FURNITURE = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                      "disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
                      "notice overlay pagination popup promo promoted recommended related reply replies search share "
                      "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split())
MAIN_TEXT = frozenset("article body content copy entry main post story text".split())
#: What follows one of these in a name says what is around or missing, as in ``has-sidebar``, not what the element is.
_ABOUT_OTHERS = frozenset("has is no not with without".split())


@lru_cache(10_000)
def name_parts(names: str) -> frozenset[str]:
    """The words that the names in a class, id or role value are made of."""
    parts = set()
    for name in names.lower().split():
        for word in name.replace("_", "-").split("-"):
            if word in _ABOUT_OTHERS:
                break
            parts.add(word)
    return frozenset(parts)


class Node:
    """An element; ``parts`` holds its texts and child nodes in page order."""

    __slots__ = ("tag", "names", "parent", "parts", "text", "linked", "marks", "below", "keep")

    def __init__(self, tag: str, names: frozenset[str], parent: Node | None, keep: str | None = None):
        self.tag, self.names, self.parent, self.keep = tag, names, parent, keep
        self.parts: list[str | Node] = []
        self.text = self.linked = self.marks = self.below = 0


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", frozenset(), None)
        self.links = self.hidden = 0
        self.opened = defaultdict(int)

    def handle_starttag(self, tag, attrs):
        if self.opened["head"] and tag not in _IN_HEAD:
            self.handle_endtag("head")
        if tag in ("html", "body"):
            return
        if tag in _ENDS_P:
            self._imply_end(tag)
        names, keep = frozenset(), None
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names |= name_parts(value)
            elif key == "data-keep":
                keep = value
        node = Node(tag, names, self.open, keep)
        self.open.parts.append(node)
        if tag not in VOID:
            self.open = node
            self.opened[tag] += 1
            self.links += tag == "a"
            self.hidden += tag in HIDDEN

    def _imply_end(self, tag):
        ended, opened = _ENDED_BY[tag], self.opened
        for name in ended:
            if opened[name]:
                break
        else:
            return
        node = self.open
        while node.parent and node.tag not in _WALLS:
            if node.tag in ended:
                self._close(node)
                return
            node = node.parent

    def _close(self, node):
        while self.open is not node.parent:
            self.opened[self.open.tag] -= 1
            self.links -= self.open.tag == "a"
            self.hidden -= self.open.tag in HIDDEN
            self.open = self.open.parent

    def handle_endtag(self, tag):
        if not self.opened[tag]:
            return
        node = self.open
        while node.tag != tag:
            node = node.parent
        self._close(node)

    def handle_data(self, data):
        if self.hidden:
            return
        self.open.parts.append(data)
        size = len(data) - data.count(" ") - data.count("\n")
        self.open.text += size
        self.open.linked += size if self.links else 0
        self.open.marks += data.count(".") + data.count(",")


def parse(html: str) -> Node:
    """The tree of ``html``; broken mark-up gives the tree a browser would roughly build."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def blocks_of(root: Node) -> list[Node]:
    """All elements but inline and hidden ones, parents first, with their measures summed over what is below them."""
    found, stack = [], [root]
    every = []
    while stack:
        node = stack.pop()
        every.append(node)
        if node.tag not in HIDDEN:
            if node.tag not in INLINE:
                found.append(node)
            stack.extend([p for p in reversed(node.parts) if isinstance(p, Node)])
    for node in reversed(every):
        if node.parent and node.tag not in HIDDEN:
            up = node.parent
            up.text, up.linked, up.marks, up.below = (
                up.text + node.text, up.linked + node.linked, up.marks + node.marks, up.below + node.below + 1)
    return found


def _family(up: Node | None) -> tuple[dict[int, int], int, Counter]:
    """Of the visible elements directly in ``up``: their places by identity, the longest text, and the number of each tag."""
    children = [p for p in up.parts if isinstance(p, Node) and p.tag not in HIDDEN] if up else []
    return ({id(c): i for i, c in enumerate(children)}, max((c.text for c in children), default=0),
            Counter(c.tag for c in children))


def measures(blocks: list[Node]) -> list[list[float]]:
    """One row per block: size and density of its subtree, names, depth, and how it compares with its siblings."""
    rows, seen, families = [], {}, {}
    page = max(blocks[0].text, 1)
    for node in blocks:
        up = node.parent
        depth, bad_above, good_above, kinds_above = seen.get(id(up), (0, 0, 0, 0))
        bad, good = len(node.names & FURNITURE), len(node.names & MAIN_TEXT)
        kind = _KIND.get(node.tag, -1)
        seen[id(node)] = (depth + 1, bad_above + bad, good_above + good, kinds_above | (1 << kind if kind >= 0 else 0))
        if id(up) not in families:
            families[id(up)] = _family(up)
        places, longest, tags = families[id(up)]
        size = max(node.text, 1)
        rows.append([
            min(node.text, 5000), node.text / (node.below + 1), node.linked / size, node.marks / size, node.below,
            node.text / page, node.text / max(up.text if up else page, 1), depth, bad, good, bad_above, good_above,
            kind, _KIND.get(up.tag, -1) if up else -1, *[kinds_above >> i & 1 for i in range(5)], kinds_above >> 5 & 1, len(places),
            places.get(id(node), 0) / max(len(places) - 1, 1), longest / size, tags[node.tag] / max(len(places), 1)])
    return rows


def text_of(root: Node, kept: set[int]) -> str:
    """The text of the kept blocks: white space as one space, one line per block."""
    lines, line = [], []

    def end_line():
        if words := " ".join("".join(line).split()):
            lines.append(words)
        line.clear()

    stack: list = [root]
    while stack:
        part = stack.pop()
        if part is None:
            end_line()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif part.tag in INLINE:
            stack.extend(reversed(part.parts))
        elif part.tag not in HIDDEN:
            end_line()
            if id(part) in kept:
                stack.append(None)
                stack.extend(reversed(part.parts))
    end_line()
    return "\n".join(lines)
