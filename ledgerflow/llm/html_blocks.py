"""A web page as a tree of block elements with runs of text as its leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements inside a line of text; all others start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page. What a head may hold is here or void, so the head itself needs no end.
HIDDEN = frozenset("annotation annotation-xml iframe noscript object script select style svg template textarea title".split())
#: Hidden elements that a slash in the start tag closes; HTML ignores it in the others.
SELF_CLOSING = frozenset("annotation annotation-xml svg".split())
#: Elements that end when the next one like them starts.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What a paragraph or an item cannot reach out of.
SCOPES = frozenset("article aside body blockquote div dl footer form header main nav ol section table tbody td th ul".split())
_WORD = re.compile(r"[a-z]+")
_CUT_MARKUP = re.compile(r"<[A-Za-z/!?]")


@dataclass
class Block:
    """An element, or (without ``tag``) a run of text in one."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0
    chars: int = 0
    wanted: bool | None = None


@dataclass
class _Run:
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("#page", -1)]
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.open_tags: Counter[str] = Counter()
        self.run = _Run()
        self.links = self.hidden = 0

    def _end_run(self) -> None:
        text = " ".join("".join(self.run.parts).split())
        if text:
            parent = self.open[-1][1]
            self.blocks.append(Block("", parent, text=text, chars=len(text), link_chars=min(len(text), self.run.link_chars)))
        self.run = _Run()
        self.links = 0

    def _end_from(self, i: int) -> None:
        self.open_tags.subtract(tag for tag, _ in self.open[i:])
        del self.open[i:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section in square brackets is a comment up to the next ``>``, whatever it holds."""
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            self.hidden += tag == self.hidden_tag
            return
        if tag in HIDDEN:
            self.hidden, self.hidden_tag = 1, tag
            return
        if tag == "head":
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.run.parts.append(" ")
            return
        self._end_run()
        ends = SIBLINGS.get(tag, {"p"} if tag in SCOPES or tag[:1] == "h" else set())
        for i in range(len(self.open) - 1, 0, -1) if any(self.open_tags[end] for end in ends) else ():
            if self.open[i][0] in ends:
                self._end_from(i)
                break
            if self.open[i][0] in SCOPES and self.open[i][0] not in ("td", "th"):
                break
        if tag in VOID:
            return
        names: tuple[str, ...] = ()
        wanted = None
        for name, value in attrs:
            if value and name in ("class", "id", "role", "itemprop"):
                names += tuple(_WORD.findall(value.lower()))
            elif name == "data-wanted":
                wanted = value == "yes"
        self.blocks.append(Block(tag, self.open[-1][1], names, wanted=wanted))
        self.open.append((tag, len(self.blocks) - 1))
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in SELF_CLOSING:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden -= tag == self.hidden_tag
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._end_run()
                self._end_from(i)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.parts.append(data)
            if self.links:
                self.run.link_chars += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """Blocks in page order, parents first. The first block is the page itself.

    Broken markup is read as browsers mostly do: an unclosed paragraph ends at
    the next block, an end tag without a start is ignored, and so is a tag or
    comment that the end of the page cuts off.
    """
    builder = _Builder()
    builder.feed(html or "")
    if _CUT_MARKUP.match(builder.rawdata):
        builder.rawdata = ""
    builder.close()
    builder._end_run()
    blocks = builder.blocks
    for block in reversed(blocks[1:]):
        blocks[block.parent].chars += block.chars
        blocks[block.parent].link_chars += block.link_chars
    return blocks
