"""Property cards of a stored search-result page, read with the standard library's HTML parser.

This is the one piece of per-row Python in the engine: Spark has no HTML parser, so each page is
parsed inside a task (see :mod:`starmart.operators.cards`).

Field lookups follow the collector's selectors, taking the first match inside each card:

* card:   ``div[data-testid="property-card"]``
* name:   ``div[data-testid="title"]``
* price:  ``span[data-testid="price-and-discounted-price"]``
* rating: ``div[data-testid="review-score"] > div:first-child``
* review: ``div[data-testid="review-score"] > div:last-child``

An element's text has character references decoded, starts a new line at every ``div`` inside
it, collapses runs of spaces, tabs and line breaks to one space, trims each line of spaces and
drops empty lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

CARD_ID = "property-card"
TITLE_ID = "title"
PRICE_ID = "price-and-discounted-price"
SCORE_ID = "review-score"

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(("script", "style"))
_RUNS = re.compile(r"[ \t\n\r\f]+")
_BREAK = object()


class _Text:
    """Collects the text of one element."""

    def __init__(self):
        self.parts: list = []

    def render(self) -> str:
        lines, cur = [], []
        for p in self.parts + [_BREAK]:
            if p is _BREAK:
                line = _RUNS.sub(" ", "".join(cur)).strip(" ")
                if line:
                    lines.append(line)
                cur = []
            else:
                cur.append(p)
        return "\n".join(lines)


@dataclass
class Card:
    name: str | None = None
    price: str | None = None
    rating: str | None = None
    review: str | None = None
    _name: _Text | None = None
    _price: _Text | None = None
    _score_seen: bool = False
    _score_children: list = field(default_factory=list)

    def finish(self) -> Card:
        self.name = self._name.render() if self._name else None
        self.price = self._price.render() if self._price else None
        if self._score_children:
            self.rating = self._score_children[0].render()
            self.review = self._score_children[-1].render()
        return self


@dataclass(slots=True)
class _Open:
    tag: str
    texts: tuple = ()
    card: Card | None = None
    score_of: Card | None = None


# Text up to a plainly written tag, and that tag: "/" of an end tag, name, attributes in double quotes.
_PLAIN_TAG = re.compile(r'([^<]*)<(/?)([a-zA-Z][a-zA-Z0-9]*)((?: [a-z][a-z0-9-]*="[^"]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9-]*)="([^"]*)"')


# Open elements of common tags that are neither card nor text; they are never changed, so all pages share them.
_PLAIN_OPEN = {tag: _Open(tag) for tag in "a b button div em h1 h2 h3 i li main nav p s section span strong u ul".split()}


class _CardParser(HTMLParser):
    """Runs of plainly written tags are read with one expression each, everything else by the library's parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Open] = []
        self.cards: list[Card] = []
        self.active: list[_Text] = []  # texts of the open elements, outermost first
        self.within: list[Card] = []  # cards that are open, outermost first
        self.hidden = 0

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def parse_starttag(self, i):
        end = self._plain_tags(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        end = i if self.cdata_elem is not None else self._plain_tags(i)
        return end if end > i else super().parse_endtag(i)

    def _plain_tags(self, i: int) -> int:
        """Handle the plain tags from ``i`` on, with the text between them; returns where they end.

        Tags without a test id are most of a page. They only open or close, so they are handled here.
        """
        match, data, stack, active = _PLAIN_TAG.match, self.rawdata, self.stack, self.active
        while m := match(data, i):
            text, closing, tag, attrs = m.groups()
            tag = tag.lower()
            if tag in HIDDEN_TAGS or (closing and attrs):
                break
            if text and active:
                self.handle_data(unescape(text))
            if closing:
                if stack and stack[-1].tag == tag:
                    self._close(stack.pop())
                else:
                    self.handle_endtag(tag)
            elif "data-testid" in attrs:
                self.handle_starttag(tag, [(name, unescape(value)) for name, value in _PLAIN_ATTRIBUTE.findall(attrs)])
            elif tag == "div" and (active or (stack and stack[-1].score_of is not None)):
                self.handle_starttag(tag, ())
            elif tag not in VOID_TAGS:
                stack.append(_PLAIN_OPEN.get(tag) or _Open(tag))
            i = m.end()
        return i

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            return
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        entry = _Open(tag)
        if tag == "div":
            for t in self.active:
                t.parts.append(_BREAK)
        if tag == "div" or tag == "span":
            self._open(entry, tag, dict(attrs).get("data-testid"))
        self.active += entry.texts
        self.stack.append(entry)

    def _open(self, entry: _Open, tag: str, testid: str | None) -> None:
        card = self.within[-1] if self.within else None
        if tag == "div" and testid == CARD_ID:
            entry.card = Card()
            self.cards.append(entry.card)
            self.within.append(entry.card)
        elif card is not None:
            parent = self.stack[-1]
            if tag == "div" and parent.score_of is not None:
                t = _Text()
                parent.score_of._score_children.append(t)
                entry.texts = (t,)
            if tag == "div" and testid == TITLE_ID and card._name is None:
                card._name = _Text()
                entry.texts += (card._name,)
            elif tag == "span" and testid == PRICE_ID and card._price is None:
                card._price = _Text()
                entry.texts = (card._price,)
            elif tag == "div" and testid == SCORE_ID and not card._score_seen:
                card._score_seen = True
                entry.score_of = card

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        if not self.stack or (self.stack[-1].tag != tag and not any(o.tag == tag for o in self.stack)):
            return
        while self.stack:
            o = self.stack.pop()
            self._close(o)
            if o.tag in HIDDEN_TAGS:
                self.hidden = max(0, self.hidden - 1)
            if o.tag == tag:
                break

    def _close(self, o: _Open) -> None:
        if o.texts:
            del self.active[-len(o.texts) :]
        if o.card is not None:
            self.within.pop()

    def handle_data(self, data):
        if self.hidden:
            return
        for t in self.active:
            t.parts.append(data)


def parse_cards(html: str | None) -> list[Card]:
    """Cards of a page in document order; NULL or empty html gives none."""
    if not html:
        return []
    p = _CardParser()
    p.feed(html)
    p.close()
    return [c.finish() for c in p.cards]


def _register() -> None:
    from starmart.functions._ship import ship_by_value

    ship_by_value(__name__)


_register()
