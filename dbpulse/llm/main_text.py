"""Main text of web pages, picked block by block by a small recurrent network."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.functions import pandas_udf

#: Slots that tag paths and words are hashed to, and the width of the network's state in each direction.
PATH_SLOTS, WORD_SLOTS, STATE = 1024, 32, 16

#: Pages that the network is trained on, and passes over them.
TRAINING_PAGES, EPOCHS = 1500, 8

#: Characters of pages that are labelled together.
CHARACTERS_AT_ONCE = 2_000_000

#: Blocks whose features are held at once; of the others only what they add to the network's gates.
BLOCKS_AT_ONCE = 4096

#: Elements that end the block before them and begin another.
_BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead title tr ul""".split())

#: Elements that have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose text is never shown as a page's text.
_HIDDEN = frozenset("script style template noscript svg head title iframe object textarea select".split())

#: For an element, the elements that its start closes if they are the innermost open blocks; other blocks close a "p".
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


class _Slots(dict[str, int]):
    """Slot of a name or word by checksum, remembered for the most recent ones."""

    def __init__(self, count: int) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, name: str) -> int:
        if len(self) > 1 << 18:
            self.clear()
        self[name] = slot = zlib.crc32(name.encode("utf-8", "replace")) % self.count
        return slot


_PATHS, _WORDS = _Slots(PATH_SLOTS), _Slots(WORD_SLOTS)


def way_of(names: Sequence[str], before: int = 0) -> int:
    """A way through a page as a bit for each slot of its names, going on from the way ``before``."""
    for name in names:
        before |= 1 << _PATHS[name]
    return before


class _Element(NamedTuple):
    tag: str
    way: int
    hidden: bool
    block: int  #: Place of the innermost open block, itself included; -1 for none.


_ROOT = _Element("", 0, False, -1)


class _Blocks(HTMLParser):
    """Splits a page into leaf blocks: the way to each, and its text.

    Every open element knows what its ancestors add up to and every tag where
    it is open, so a tag costs the same however deep it stands.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_ROOT]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.found: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.way = 0

    def updatepos(self, i: int, j: int) -> int:
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((self.way, text))
        self.text, self.way = [], 0

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: Sequence[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in _BLOCKS:
            self.end_block()
            closes = _CLOSES.get(tag, {"p"})
            while (block := self.open[-1].block) > 0 and self.open[block].tag in closes:
                self.close_from(block)
        if tag not in _VOID:
            marks = [f"{word}." for name, value in attrs if name in ("class", "id", "role") and value
                     for word in value.lower().replace("_", "-").replace("-", " ").split()]
            above, place = self.open[-1], len(self.open)
            self.places[tag].append(place)
            self.open.append(_Element(tag, way_of([tag, *marks] if tag in _BLOCKS or tag == "a" else marks, above.way),
                                      above.hidden or tag in _HIDDEN, place if tag in _BLOCKS else above.block))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if (places := self.places.get(tag)) and (tag in _BLOCKS or places[-1] > self.open[-1].block):
            self.close_from(places[-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.text.append(data)
            if not self.way and not data.isspace():
                self.way = self.open[-1].way


def blocks(html: str | None) -> list[tuple[int, str]]:
    """Leaf blocks in page order: slots of the tags, classes, ids and roles from the root down, and the text.

    Character references are decoded and white space becomes single spaces.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def features(found: Sequence[tuple[int, str]]) -> np.ndarray:
    """One row per block: hashed names of its path, shares of hashed words, and the length of its text."""
    rows = np.zeros((len(found), PATH_SLOTS + WORD_SLOTS + 2), np.float32)
    if not found:
        return rows
    ways = np.frombuffer(b"".join(way.to_bytes(PATH_SLOTS // 8, "little") for way, _ in found), np.uint8)
    rows[:, :PATH_SLOTS] = np.unpackbits(ways.reshape(len(found), -1), axis=1, bitorder="little")
    sizes = np.array([text.count(" ") + 1 for _, text in found])
    words = np.fromiter(map(_WORDS.__getitem__, " ".join([text for _, text in found]).split(" ")), np.int64, sizes.sum())
    slots = np.bincount(np.repeat(np.arange(len(found)) * WORD_SLOTS, sizes) + words, minlength=len(found) * WORD_SLOTS)
    rows[:, PATH_SLOTS:-2] = slots.reshape(-1, WORD_SLOTS) / (16 * sizes[:, None])
    rows[:, -2] = np.log1p(sizes) / 5
    rows[:, -1] = [text[-1] in ".!?" for _, text in found]
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM over the blocks of a page; says for each block whether it is main text."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        width = PATH_SLOTS + WORD_SLOTS + 2
        self.weights: dict[str, np.ndarray] = {"out": random.normal(0, 0.1, (2 * STATE, 1)), "bias": np.zeros(1)}
        for way in ("forth", "back"):
            self.weights |= {f"in {way}": random.normal(0, 0.1, (width, 4 * STATE)),
                             f"state {way}": random.normal(0, 0.2, (STATE, 4 * STATE)),
                             f"bias {way}": np.repeat([0.0, 1.0, 0.0, 0.0], STATE)}

    def _run(self, drive: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """States after each step of (steps, pages, gates); gates are input, forget, output, new.

        What each step went through is added to ``kept``.
        """
        state = cell = np.zeros((drive.shape[1], STATE), drive.dtype)
        states = np.zeros((*drive.shape[:2], STATE), drive.dtype)
        for t in range(len(drive)):
            gates = drive[t] + state @ self.weights[f"state {way}"]
            let, hold, show = np.split(_sigmoid(gates[:, :3 * STATE]), 3, axis=1)
            new = np.tanh(gates[:, 3 * STATE:])
            before, cell = (state, cell), hold * cell + let * new
            state = show * np.tanh(cell)
            states[t] = state
            if kept is not None:
                kept.append((before, let, hold, show, new, cell))
        return states

    def _drive(self, rows: np.ndarray, way: str) -> np.ndarray:
        return rows @ self.weights[f"in {way}"] + self.weights[f"bias {way}"]

    def drives(self, found: Sequence[tuple[int, str]]) -> np.ndarray:
        """What each block adds to the gates, those of the way forth before those of the way back."""
        parts = (features(found[i:i + BLOCKS_AT_ONCE]) for i in range(0, len(found), BLOCKS_AT_ONCE))
        return np.concatenate([np.zeros((0, 8 * STATE), np.float32), *(
            np.concatenate([self._drive(rows, "forth"), self._drive(rows, "back")], 1) for rows in parts)])

    def chances(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page, given as ``drives``, the chance of each of its blocks to be main text.

        Equally long pages run together.
        """
        found = [np.zeros(0)] * len(pages)
        sizes = np.array([len(rows) for rows in pages])
        for size in np.unique(sizes[sizes > 0]).tolist():
            places = np.flatnonzero(sizes == size)
            rows = np.stack([pages[i] for i in places], 1)
            forth, back = rows[..., :4 * STATE], rows[::-1, :, 4 * STATE:]
            states = np.concatenate([self._run(forth, "forth"), self._run(back, "back")[::-1]], 2)
            chances = _sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0]
            for column, i in enumerate(places.tolist()):
                found[i] = chances[:, column]
        return found

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over a batch of pages with equally many blocks."""
        kept: dict[str, list] = {"forth": [], "back": []}
        forth, back = (self._run(self._drive(given, way), way, kept[way])
                       for way, given in (("forth", rows), ("back", rows[::-1])))
        both = np.concatenate([forth, back[::-1]], 2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"])[..., 0] - labels)[..., None] / labels.size
        found = {"out": np.einsum("tbs,tbo->so", both, error), "bias": error.sum((0, 1))}
        shown = error @ self.weights["out"].T
        for way, given, push in (("forth", rows, shown[..., :STATE]), ("back", rows[::-1], shown[::-1, :, STATE:])):
            inner = np.zeros((*rows.shape[:2], 4 * STATE))
            down, carried = np.zeros((rows.shape[1], STATE)), np.zeros((rows.shape[1], STATE))
            recurrent = np.zeros((STATE, 4 * STATE))
            for t in range(len(rows) - 1, -1, -1):
                (state, cell_before), let, hold, show, new, cell = kept[way][t]
                down = down + push[t]
                flat = np.tanh(cell)
                carried = carried + down * show * (1 - flat ** 2)
                inner[t] = np.concatenate([carried * new * let * (1 - let), carried * cell_before * hold * (1 - hold),
                                           down * flat * show * (1 - show), carried * let * (1 - new ** 2)], 1)
                recurrent += state.T @ inner[t]
                down, carried = inner[t] @ self.weights[f"state {way}"].T, carried * hold
            found |= {f"in {way}": np.einsum("tbf,tbg->fg", given, inner, optimize=True),
                      f"state {way}": recurrent, f"bias {way}": inner.sum((0, 1))}
        return found

    def train(self, pages: Sequence[tuple[np.ndarray, np.ndarray]], epochs: int, seed: int = 0) -> Labeller:
        """Adam with falling steps, over batches of pages that are cut to one number of blocks."""
        random, done = np.random.default_rng(seed), 0
        means = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        order = sorted(range(len(pages)), key=lambda i: len(pages[i][1]))
        batches = [order[i:i + 16] for i in range(0, len(order), 16)]
        for _ in range(epochs):
            for batch in random.permutation(len(batches)).tolist():
                chosen = [pages[i] for i in batches[batch]]
                steps = min(len(labels) for _, labels in chosen)
                starts = [int(random.integers(0, len(labels) - steps + 1)) for _, labels in chosen]
                rows = np.stack([r[s:s + steps] for (r, _), s in zip(chosen, starts)], 1).astype(float)
                labels = np.stack([y[s:s + steps] for (_, y), s in zip(chosen, starts)], 1).astype(float)
                rate = 0.02 * (1 - done / (epochs * len(batches)))
                done += 1
                for name, slope in self._gradients(rows, labels).items():
                    mean, square = means[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9 ** done)) / (
                        np.sqrt(square / (1 - 0.99 ** done)) + 1e-8)
        self.weights = {name: values.astype(np.float32) for name, values in self.weights.items()}
        return self


#: Ways to the main text of a page, as open elements with their classes and ids.
_MAIN = ("article", "main", "main article", "div article", "div content. article", "div content.", "div main. content.",
         "div post. body.", "div entry. content.", "div article. body.", "section story.", "div text.", "main div", "",
         "div page. div", "table tr td content.", "div wrapper. main section", "div container. div post.")

#: Ways to what surrounds it.
_AROUND = ("header", "header div", "div header.", "div top. bar.", "div masthead.", "div banner.", "div logo.",
           "nav ul li a", "nav a", "div menu. ul li a", "ul nav. li a", "div breadcrumb. a", "div navigation. ul li",
           "footer", "footer p", "footer div", "div footer. p", "div copyright.", "div legal.", "aside", "aside p",
           "aside ul li a", "div sidebar. p", "div sidebar. ul li", "div widget. p", "div related. ul li a",
           "div recommended. a", "section related. h3", "div ad.", "div ads. p", "div advert.", "div advertisement. p",
           "div sponsored. p", "div sponsor. a", "div promo. p", "section promotion. p", "div banner. ad. p",
           "div cookie. notice. p", "div cookies. p", "div consent. p", "div notice. p", "div alert. p", "div popup. p",
           "div modal. p", "div newsletter. p", "div subscribe. p", "div paywall. p", "form", "form p", "form label",
           "form button", "form fieldset legend", "div login. form label", "div search. form", "div comments. p",
           "div comments. h2", "div comments. h3", "section comments. p", "section comments. article comment. p",
           "ol comment. list. li p", "div comment. p", "div comment. body. p", "div disqus. thread. p",
           "div replies. p", "ul comments. li", "div share. a", "div social. ul li a", "div tags. a", "div author. p",
           "div pagination. a", "div pager. a", "button", "dialog p", "menu li", "div toolbar. a")

#: What blocks of main text are made of.
_PARTS = ("p", "p", "p", "p", "p", "p", "h1", "h2", "h3", "ul li", "ol li", "blockquote", "blockquote p", "pre",
          "table tr td", "table tbody tr td", "dl dd", "div", "div p", "section p", "section h2", "figure figcaption")


def training_page(random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a made-up page: surroundings, main text with some of them inside, surroundings.

    Words are drawn at random, so that the network learns from where blocks
    stand, not from one language.
    """
    def block(way: str, most: int) -> tuple[int, str]:
        words = ["w%d" % i for i in random.integers(0, 1 << 30, random.integers(1, most))]
        return way_of(f"html body {frame} {way}".split()), " ".join(words) + ("." if random.random() < 0.6 else "")

    def around(inside: str = "") -> list[tuple[int, str]]:
        way = str(random.choice(_AROUND))
        return [block(f"{inside} {way}", 40) for _ in range(random.integers(1, 5))]

    frame = " ".join(f"div x{i}." if i % 4 == 0 else "div" for i in random.integers(0, 1 << 30, random.integers(0, 3)))
    found, labels = [], []
    for _ in range(random.integers(0, 5)):
        found += around()
    labels += [0] * len(found)
    main = str(random.choice(_MAIN))
    for i in range(random.integers(1, 60 if random.random() < 0.1 else 12)):
        if i and random.random() < 0.15:
            found += around(main)
            labels += [0] * (len(found) - len(labels))
        part = "h1" if i == 0 and random.random() < 0.7 else str(random.choice(_PARTS))
        found.append(block(f"{main} {part}", 120))
        labels.append(1)
    for _ in range(random.integers(0, 6)):
        found += around()
    return features(found), np.array(labels + [0] * (len(found) - len(labels)))


@cache
def trained_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 0) -> Labeller:
    """A labeller trained on made-up pages; the same numbers give the same weights."""
    random = np.random.default_rng(seed)
    return Labeller(seed).train([training_page(random) for _ in range(pages)], epochs, seed)


def main_text_extractor(spark: SparkSession, labeller: Labeller | None = None) -> Callable[[Column], Column]:
    """A function from a column of HTML to its main text, blocks in page order joined by an empty line.

    The whole page is read and nothing is cut.  A null or empty page, or one
    without main text, gives an empty text.
    """
    model = spark.sparkContext.broadcast(labeller or trained_labeller())

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = []
        parts = pages.str.len().fillna(0).cumsum() // CHARACTERS_AT_ONCE
        for _, part in pages.groupby(parts, sort=True):
            found = [blocks(page) for page in part]
            rows = model.value.drives([block for page in found for block in page])
            rows = np.split(rows, np.cumsum([len(page) for page in found])[:-1])
            for page, chances in zip(found, model.value.chances(rows)):
                texts.append("\n\n".join(text for (_, text), chance in zip(page, chances) if chance >= 0.5))
        return pd.Series(texts, dtype=object)

    return extract
