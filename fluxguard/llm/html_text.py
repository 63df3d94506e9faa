"""Main text of web pages, chosen block by block with a bidirectional LSTM.

A page is cut into its leaf blocks: runs of text between block-level tags. Each
block is described by its tag path (tags, classes, ids and roles of the elements
around it), its hashed words and its length. One LSTM reads the blocks from the
first to the last and one the other way, so every block is judged with the whole
page in view.

The network is trained on a bounded sample of the pages themselves. Blocks of pages
with an ``article`` or ``main`` element are the examples: good inside it, bad outside
and inside navigation, asides, footers, forms and elements named as adverts, notices,
comments and the like. Tag paths are hidden now and then during training, so that
words and neighbours count where markup says nothing.

Character references are decoded, white space becomes one space, and kept blocks are
joined by a space in page order. Scripts, styles, comments and the head's title are
no blocks. Null and empty pages have an empty text.
"""

from __future__ import annotations

import collections
import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxguard.llm import arrays as A

# Pages that the network learns from, chosen by a hash of their content.
TRAINING_PAGES = 600
UNITS = 12
_PATH_BITS = 128
_WORD_SLOTS = 32
_INPUTS = _PATH_BITS + _WORD_SLOTS + 3

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track".split())
_UNREAD = "script|style|template|title|noscript|iframe|svg|math|object"
def _tag_pattern(attributes: str) -> re.Pattern[str]:
    """Comments, unread elements and tags; the last kind has groups (slash, name, attributes) and may lack its end."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>]){attributes}(?<=/)>|<({_UNREAD})(?=[\s/>]){attributes}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
        rf"|<(/?)([a-z][^\s/>]*+)({attributes})>?", re.S | re.I)


# A quote opens a value only after an equals sign; one that is never closed is part of a name.
_TAG = _tag_pattern(r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+)*+""")
_UNQUOTED_TAG = _tag_pattern("[^>]*+")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

# Element names and naming words that mark what is not part of an article.
_ASIDE_TAGS = set("nav aside footer form menu button select".split())
_ASIDE_WORDS = set("ad ads advert advertisement banner breadcrumb comment comments consent cookie disclaimer footer menu nav navigation newsletter "
                   "notice popup promo related replies share sidebar social sponsor sponsored subscribe widget".split())


class Element(NamedTuple):
    """An open element: its name, the hashed names on the path to it, and what its markup says of its text.

    ``aside`` holds the (name, naming words) of the elements around it that mark what is
    not part of an article; ``begin`` is where the outermost article element around it starts.
    """

    name: str
    path: int
    article: bool
    aside: tuple[tuple[str, ...], ...]
    begin: int


def _open(parent: Element, name: str, attributes: str, wrappers: set[tuple[str, ...]]) -> Element:
    named = [w for found in _NAMED.findall(attributes) for w in _WORDS.findall("".join(found).lower())] if attributes else []
    mark = (name, *named)
    if name in ("html", "body") or mark in wrappers:
        return parent._replace(name=name)
    path = parent.path | 1 << zlib.crc32(name.encode()) % 64
    for word in named:
        path |= 1 << 64 + zlib.crc32(word.encode()) % 64
    article = parent.article or name in ("article", "main") or "main" in named
    aside = name in _ASIDE_TAGS or (name == "header" and not article) or (name != "main" and not _ASIDE_WORDS.isdisjoint(named))
    return Element(name, path, article, (*parent.aside, mark) if aside else parent.aside, parent.begin)


def _tags(page: str) -> Iterator[re.Match[str]]:
    """Tags, comments and unread elements of a page in order.

    From a tag on that its quotes leave without an end, tags end at their first ``>``,
    so no part of a page is searched again for every tag before it.
    """
    at = 0
    for pattern in (_TAG, _UNQUOTED_TAG):
        for tag in pattern.finditer(page, at):
            if tag[3] and page[tag.end() - 1] != ">":
                at = tag.start()
                break
            yield tag
        else:
            return


def leaf_blocks(page: str) -> list[tuple[str, Element]]:
    """Non-empty text blocks of a page in order, each with the innermost block element around it.

    Elements around the page's main element or its longest article, such as a wrapper
    of class ``no-sidebar``, say nothing of the text in them.
    """
    blocks, around = _cut(page, set())
    if not around:
        return blocks
    sizes = collections.Counter()
    for text, element in blocks:
        sizes[element.begin] += len(text)
    del sizes[-1]
    longest = max(sizes, key=sizes.__getitem__, default=-1)
    wrappers = {mark for begin, marks in around if begin in (-1, longest) for mark in marks}
    return _cut(page, wrappers)[0] if wrappers else blocks


def _cut(page: str, wrappers: set[tuple[str, ...]]) -> tuple[list[tuple[str, Element]], list[tuple[int, tuple[tuple[str, ...], ...]]]]:
    """Blocks of a page, and the marked elements around each article (by its start) and main element (-1)."""
    blocks: list[tuple[str, Element]] = []
    around: list[tuple[int, tuple[tuple[str, ...], ...]]] = []
    stack = [Element("", 0, False, (), -1)]
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((text, stack[-1]))

    at = 0
    for tag in _tags(page):
        parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _INLINE:
            continue
        close_block()
        if tag[2]:
            if any(e.name == name for e in reversed(stack)):
                while stack.pop().name != name:
                    pass
        elif name not in _VOID:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1].name == name:
                stack.pop()
            parent = stack[-1]
            if name in ("article", "main") and parent.begin < 0:
                begin = tag.start() if name == "article" else -1
                if parent.aside and all(m[0] == "form" or m[0] not in _ASIDE_TAGS for m in parent.aside):
                    around.append((begin, parent.aside))
                parent = parent._replace(begin=begin)
            stack.append(_open(parent, name, tag[4], wrappers))
    parts.append(page[at:])
    close_block()
    return blocks, around


def describe(blocks: list[tuple[str, Element]]) -> np.ndarray:
    """Input vectors of blocks: path bits, hashed words, length, share of letters, a constant."""
    out = np.zeros((len(blocks), _INPUTS), np.float32)
    if blocks:
        paths = np.frombuffer(b"".join(e.path.to_bytes(16, "little") for _, e in blocks), np.uint8).reshape(-1, 16)
        out[:, :_PATH_BITS] = np.unpackbits(paths, axis=1)
        data, offsets = A.utf8(pa.array([t for t, _ in blocks], pa.string()))
        letters = A.byte_class((0x61, 0x7A), (0x80, 0xFF))[A.LOWER]
        starts, ends, first = A.word_spans(data, offsets, letters)
        slot = A.span_hashes(A.prefix_sums(A.LOWER[data]), starts, ends) % np.uint64(_WORD_SLOTS)
        block = np.repeat(np.arange(len(blocks)), np.diff(first))
        counts = np.bincount(block * _WORD_SLOTS + slot.astype(np.int64), minlength=len(blocks) * _WORD_SLOTS).reshape(-1, _WORD_SLOTS)
        out[:, _PATH_BITS:-3] = counts / np.maximum(np.diff(first), 1)[:, None]
        out[:, -3] = np.log1p(np.diff(offsets)) / 8
        out[:, -2] = np.add.reduceat(letters[data], offsets[:-1]) / np.diff(offsets)
        out[:, -1] = 1
    return out


def _steps(first: np.ndarray, backward: bool) -> list[np.ndarray]:
    """The blocks that all pages read at step 0, 1, ..., longer pages first."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begins, length = first[:-1][order], length[order]
    live = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    return [begins[:n] + (length[:n] - 1 - t if backward else t) for t, n in enumerate(live)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, steps: list[np.ndarray], into: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM over all pages at once: the state after each block, and what training needs of every step."""
    out, memory = np.zeros((len(inputs), UNITS)), []
    fed = inputs @ into
    state = cell = np.zeros((len(steps[0]) if steps else 0, UNITS))
    for here in steps:
        before, held = state[:len(here)], cell[:len(here)]
        gates = fed[here] + before @ own
        gate = _sigmoid(gates[:, :3 * UNITS])
        keep, take, show = gate[:, :UNITS], gate[:, UNITS:2 * UNITS], gate[:, 2 * UNITS:]
        new = np.tanh(gates[:, 3 * UNITS:])
        cell = keep * held + take * new
        state = show * np.tanh(cell)
        out[here] = state
        memory.append((before, held, keep, take, show, new, cell))
    return out, memory


def _learn(inputs: np.ndarray, steps: list[np.ndarray], memory: list, own: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the LSTM's weights from the gradient of its states."""
    gates = np.zeros((len(inputs), 4 * UNITS))
    d_own = np.zeros_like(own)
    d_state, d_cell = np.zeros((0, UNITS)), np.zeros((0, UNITS))
    for here, (before, held, keep, take, show, new, cell) in zip(reversed(steps), reversed(memory), strict=True):
        total, carried = slope[here].copy(), np.zeros((len(here), UNITS))
        total[:len(d_state)] += d_state
        carried[:len(d_cell)] += d_cell
        bent = np.tanh(cell)
        carried += total * show * (1 - bent ** 2)
        d = np.concatenate([carried * held * keep * (1 - keep), carried * new * take * (1 - take),
                            total * bent * show * (1 - show), carried * take * (1 - new ** 2)], axis=1)
        gates[here] = d
        d_own += before.T @ d
        d_state, d_cell = d @ own.T, carried * keep
    return inputs.T @ gates, d_own


class Labeller(NamedTuple):
    """Weights of both LSTMs (input and recurrent) and of the decision."""

    weights: list[np.ndarray]

    def chances(self, inputs: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each block's chance of being main text."""
        into, own, back_into, back_own, decide = self.weights
        states = [_read(inputs, _steps(first, b), i, o)[0] for b, i, o in ((False, into, own), (True, back_into, back_own))]
        return _sigmoid(np.concatenate([*states, np.ones((len(inputs), 1))], axis=1) @ decide)


def train(pages: list[str], rounds: int = 250, seed: int = 6) -> Labeller | None:
    """Fit a labeller to pages whose markup names the article; None without such pages."""
    rng = np.random.default_rng(seed)
    known = [b for b in map(leaf_blocks, pages) if any(e.article and not e.aside for _, e in b)]
    if not known:
        return None
    described = [describe(b) for b in known]
    wanted = [np.array([e.article and not e.aside for _, e in b], float) for b in known]
    shapes = [(_INPUTS, 4 * UNITS), (UNITS, 4 * UNITS)] * 2 + [(2 * UNITS + 1,)]
    weights = [rng.normal(0, 0.15, s) for s in shapes]
    speed, spread = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, rounds + 1):
        chosen = rng.choice(len(known), min(32, len(known)), replace=False)
        inputs = np.concatenate([described[i] for i in chosen]).astype(float)
        inputs[rng.random(len(inputs)) < 0.1, :_PATH_BITS] = 0
        first = np.concatenate([[0], np.cumsum([len(described[i]) for i in chosen])])
        runs = [(_steps(first, back), weights[2 * back], weights[2 * back + 1]) for back in (False, True)]
        read = [_read(inputs, s, i, o) for s, i, o in runs]
        states = np.concatenate([read[0][0], read[1][0], np.ones((len(inputs), 1))], axis=1)
        error = (_sigmoid(states @ weights[4]) - np.concatenate([wanted[i] for i in chosen])) / len(inputs)
        slopes: list[np.ndarray] = []
        for k, (steps, _, own) in enumerate(runs):
            slopes += _learn(inputs, steps, read[k][1], own, error[:, None] * weights[4][k * UNITS:(k + 1) * UNITS])
        slopes.append(states.T @ error)
        for k, slope in enumerate(slopes):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope ** 2
            weights[k] = weights[k] - 0.03 * (speed[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return Labeller(weights)


def fit(pages: DataFrame, page: str = "html", sample: int = TRAINING_PAGES) -> Labeller | None:
    """Train on about ``sample`` of the pages."""
    share = sample / max(pages.count(), 1)
    print_of = F.pmod(F.xxhash64(page), F.lit(1 << 20))
    found = pages.where(F.col(page).isNotNull() & (print_of < share * (1 << 20))).select(page).limit(2 * sample).collect()
    return train(sorted(r[0] for r in found))


def main_texts(pages: DataFrame, labeller: Labeller | None, keep: list[str], page: str = "html") -> DataFrame:
    """The ``keep`` columns with the page's main text and its number of characters.

    Without a labeller every block is main text.
    """
    schema = T.StructType([*(pages.schema[c] for c in keep), *T._parse_datatype_string("text string, n_chars long").fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "_page", 1_000_000):
                read = [leaf_blocks(p or "") for p in batch.column("_page").to_pylist()]
                first = np.concatenate([[0], np.cumsum([len(b) for b in read])])
                together = [b for blocks in read for b in blocks]
                kept = np.ones(len(together), bool) if labeller is None else labeller.chances(describe(together), first) >= 0.5
                texts = [" ".join(t for (t, _), k in zip(blocks, kept[a:], strict=False) if k) for blocks, a in zip(read, first, strict=False)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.select(*keep, F.col(page).alias("_page")).mapInArrow(scan, schema)
