"""HTML pages as trees of blocks, and their alignment by simple tree matching."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

#: Elements that hold no text of their own for a reader, and those that never hold anything.
UNREAD = frozenset("head title script style template noscript iframe object svg canvas audio video map datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements around an article rather than in it.
AROUND = frozenset("nav footer aside form button select menu dialog fieldset label".split())

#: Elements that flow within a block's text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements that an opening tag of the same group ends, if they were left open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Words in a class, id or role that name something around the article.
_NAMED = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|recommended|related|replies|search|share|sharing|sidebar|signup|skip|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])""", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: What a page repeats as often as its content needs.
_REPEATED = frozenset("text p li dt dd tr td option".split())

#: A comment, an element whose content is no markup, a tag, or a tag cut off by the page's end.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)""", re.I | re.S)

#: The text of deeper elements is kept by their ancestor at this depth, so that trees can be walked recursively.
DEEPEST = 150


@dataclass
class Node:
    """A block-level element; its content is text blocks and elements in page order."""

    tag: str
    around: bool = False
    main: bool = False
    content: list = field(default_factory=list)

    def blocks(self, path: str = "") -> Iterator[tuple[str, str, bool, bool]]:
        """(path, text, in the article's element, around the article) of each text block."""
        waiting = [(path, self, self.main, self.around)]
        while waiting:
            path, node, main, around = waiting.pop()
            if isinstance(node, str):
                yield path, node, main, around
                continue
            path = f"{path}/{node.tag}"
            waiting += [(path, x, main, around) if isinstance(x, str) else (path, x, main or x.main, around or x.around) for x in reversed(node.content)]


def parse(html: str) -> Node:
    """The page's tree. Unclosed and stray tags are read as browsers do; comments and unread elements are left out."""
    root = Node("page")
    stack, text = [root], []
    open_tags: Counter[str] = Counter()

    def end_block() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            here = stack[-1]
            if len(stack) > DEEPEST:
                stack[DEEPEST - 1].content.append(Node(here.tag, here.around, here.main, [block]))
            else:
                here.content.append(block)
        text.clear()

    def close(tags: set[str], barriers: frozenset[str] = frozenset()) -> None:
        if not any(open_tags[x] for x in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                open_tags.subtract(x.tag for x in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in barriers:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        text.append(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in VOID:
            if tag in ("br", "hr"):
                text.append(" ")
            continue
        named = not token[2] and tag not in ("html", "body", "main", "article") and bool(_HIDDEN.search(token[4]) or any(_NAMED.search(a or b or c) for a, b, c in _NAMES.findall(token[4])))
        if tag in INLINE and not named and (not token[2] or not open_tags[tag]):
            continue
        end_block()
        if token[2]:
            close({tag})
            continue
        if tag not in INLINE:
            close({"p"}, frozenset(("button", "td", "th", "article")))
        if tag in _ENDS:
            close(_ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        outer = stack[-1]
        node = Node(tag, outer.around or named or tag in AROUND or tag in UNREAD or tag == "header" and not outer.main, outer.main or tag in ("article", "main"))
        if len(stack) < DEEPEST:
            outer.content.append(node)
        stack.append(node)
        open_tags[tag] += 1
    text.append(html[at:])
    end_block()
    return root


def _texts(node: Node | str) -> tuple[str, ...]:
    return (node,) if isinstance(node, str) else tuple(text for _, text, *_ in node.blocks())


def _runs(node: Node) -> list[tuple[str, list]]:
    """The content with like neighbours joined: a list's items, an article's paragraphs."""
    runs: list[tuple[str, list]] = []
    for x in node.content:
        tag = "text" if isinstance(x, str) else x.tag
        if runs and runs[-1][0] == tag and tag in _REPEATED:
            runs[-1][1].append(x)
        else:
            runs.append((tag, [x]))
    return runs


def align(a: Node, b: Node, path: str = "") -> tuple[int, list[tuple[str, str]]]:
    """Simple tree matching of two elements with the same tag.

    The size of their largest common tree, and its text blocks that are equal on
    both sides as (path, text). Order is kept, except among repeated elements such as
    paragraphs, and no element matches one at another depth.
    """
    path = f"{path}/{a.tag}"
    left, right = _runs(a), _runs(b)
    best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, (tag, xs) in enumerate(left, 1):
        for j, (other, ys) in enumerate(right, 1):
            choice = max((best[i - 1][j][0], ("left", None)), (best[i][j - 1][0], ("right", None)), key=lambda x: x[0])
            if tag == other:
                if len(xs) == len(ys) == 1 and tag != "text":
                    size, equal = align(xs[0], ys[0], path)
                else:
                    others = {_texts(y) for y in ys}
                    same = [x for x in xs if _texts(x) in others]
                    size, equal = 1 + len(same), [(p, t) for x in same for p, t in ([(path, x)] if isinstance(x, str) else [(p, t) for p, t, *_ in x.blocks(path)])]
                if best[i - 1][j - 1][0] + size > choice[0]:
                    choice = (best[i - 1][j - 1][0] + size, ("both", equal))
            best[i][j] = choice
    i, j, found = len(left), len(right), []
    while i and j:
        step, equal = best[i][j][1]
        found += equal or []
        i, j = i - (step != "right"), j - (step != "left")
    return best[-1][-1][0] + 1, found
