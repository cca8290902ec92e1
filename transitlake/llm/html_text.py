"""Main text of web pages by a recurrent labeller of text blocks.

A page is a sequence of blocks, the texts between its block-level tags.  Each block is described by the
tags and class names around it and by its words, both hashed.  A bidirectional LSTM reads the whole
sequence both ways and decides for every block, knowing all blocks before and after it, whether it
belongs to the article.

The model is trained on a bounded sample of the pages themselves.  Where a page marks its article with
a semantic tag, the marks are the labels.  So that it also learns other layouts, the same texts are set
again into pages whose parts are marked by class names only, with notices, forms, adverts and reader
comments before, inside and after the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import text_bytes, word_hashes
from transitlake.storage import scratch_table

TRAINING_PAGES = 200  # pages that the model is trained on, at most
TRAINING_BLOCKS = 20_000          # blocks of all of them together, at most
TRAINING_CHARACTERS = 20_000_000  # and characters of their html
LAYOUTS = 3           # layouts that each of them is set into
PATHS, WORDS, OTHERS = 256, 64, 5
HIDDEN = 12
EPOCHS = 6
BATCH = 16

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[^\W_]+")
# Elements whose content is never shown as text of the page.
_UNSEEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "canvas", "audio", "video"}
# Elements that begin and end a block.
_BLOCKS = set("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
              "figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre search "
              "section select summary table tbody td textarea tfoot th thead tr ul".split())
# Elements that a new one of the group ends.
_ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
         "option": {"option"}}

# Names under which pages keep their article, and parts that don't belong to it.
_ARTICLE = ["article", "main", "main article", "div content", "div post content", "div entry content", "div article body",
            "section story", "div post", "div main content", "div text", "section article"]
_BEFORE = ["header", "nav", "div header", "div menu", "ul menu", "div nav", "div navigation", "div breadcrumbs", "div topbar",
           "div cookie notice", "div notice", "div consent", "div alert", "div banner", "div ad", "div ads", "div advert", "form search",
           "aside", "div sidebar", "div masthead"]
_WITHIN = ["p ", "p ", "p ", "p ", "ul /li ", "ol /li ", "blockquote /p ", "div ", "h2 ", "h3 ", "pre ", "table /tr /td ", "figure /figcaption "]
_INSIDE = ["div ad", "aside", "div advert", "div promo", "div sponsored", "form newsletter", "div newsletter", "div related", "div share",
           "figure ad", "div subscribe", "div notice", "div social"]
_AFTER = ["section comments", "div comments", "div comment", "ol comments", "div replies", "div discussion", "aside", "div sidebar",
          "div related", "div recommended", "div widget", "div share", "form comment", "form", "footer", "div footer", "div copyright",
          "div newsletter", "div ad", "nav", "div tags", "div pagination"]

Block = tuple[str, str, int]  # text, path, characters that are links


# Names that tell what lies outside an article.
_OTHER = {"nav", "aside", "footer", "form", "button", *(n for role in (*_BEFORE, *_INSIDE, *_AFTER) for n in role.split()[1:])}
_NUMBERS = {name: PATHS + i for i, name in enumerate([*(f"<{tag}" for tag in sorted(_BLOCKS)), *sorted(_OTHER)])}


class _Open:
    """Elements that are open at a place of a page.

    An element's path names the elements around it with their classes.  A name that adds nothing to what
    the path tells is left out, so a path stays short however deep elements are nested.
    """

    def __init__(self) -> None:
        self.elements: list[tuple[str, str, int]] = []  # name, path, what the path tells as a set of bits
        self.places: dict[str, list[int]] = {}

    def _innermost(self, names: set[str]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def close(self, names: set[str], within: set[str]) -> None:
        """End the innermost open element of these names, unless one of ``within`` lies between."""
        place = self._innermost(names)
        if place >= 0 and place >= self._innermost(within):
            while len(self.elements) > place:
                self.places[self.elements.pop()[0]].pop()

    def begin(self, tag: str, names: list[str]) -> None:
        path, told = self.elements[-1][1:] if self.elements else ("", 0)
        added = []
        for name, key in ((tag, f"<{tag}"), *((n, n) for n in names)):
            bit = 1 << (_NUMBERS[key] if key in _NUMBERS else crc32(name.encode()) % PATHS)
            added.append("" if told & bit else name)
            told |= bit
        if any(added):
            path = f"{path}/{added[0]} {' '.join(filter(None, added[1:]))}"
        self.places.setdefault(tag, []).append(len(self.elements))
        self.elements.append((tag, path, told))

    def path(self) -> str:
        return f"{self.elements[-1][1]}/{self.elements[-1][0]} " if self.elements else ""


def blocks(html: str) -> list[Block]:
    """Non-empty text blocks of a page in order; white space within a block is one space."""
    found: list[Block] = []
    around = _Open()
    pieces: list[str] = []
    links = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(pieces).split())
        if text:
            found.append((text, around.path(), links))
        pieces.clear()
        links = 0

    def add(raw: str) -> None:
        nonlocal links
        if raw:
            pieces.append(unescape(raw) if "&" in raw else raw)
            links += len(raw) * in_link

    while True:
        tag = _TAG.search(html, at)
        add(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in _UNSEEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in _BLOCKS:
            end_block()
            if closing:
                around.close({name}, {"table", "td", "th"} - {name} if name not in ("table", "tr", "tbody", "div", "body", "html") else set())
                continue
            if name != "label":
                around.close({"p"}, {"table", "td", "li", "div", "button"})
            around.close(_ENDS.get(name, set()), {"ul", "ol", "dl", "table", "select"})
            if name != "hr":
                around.begin(name, _PART.findall(" ".join("".join(m) for m in _NAMES.findall(attributes)).lower()) if attributes else [])
    end_block()
    return found


_paths: dict[str, np.ndarray] = {}


def _path_row(path: str) -> np.ndarray:
    """Hashed names of a path, each once; the innermost element also counts by itself."""
    if path not in _paths:
        if len(_paths) > 20_000:
            _paths.clear()
        row = np.zeros(PATHS, np.float32)
        row[[crc32(name.encode()) % PATHS for name in path.replace("/", " ").split()]] = 1
        row[crc32(b"/" + path.rpartition("/")[2].split(" ")[0].encode()) % PATHS] = 1
        _paths[path] = row
    return _paths[path]


def describe(sequence: list[Block]) -> np.ndarray:
    """A row for each block: its path, the shares of its hashed words, and a few measures."""
    hashes, words = word_hashes(*text_bytes(pa.array([b[0] for b in sequence], pa.large_string())))
    n, some = len(sequence), np.maximum(words, 1)
    bucket = (hashes >> np.uint64(58)).astype(np.int64)
    shares = np.bincount(np.repeat(np.arange(n), words) * WORDS + bucket, minlength=n * WORDS).reshape(n, WORDS) / np.sqrt(some)[:, None]
    length = np.array([len(b[0]) for b in sequence])
    measures = np.stack([np.log1p(words) / 5, [b[2] / max(1, len(b[0])) for b in sequence],
                         [b[0][-1:] in ".!?\"" for b in sequence], length / some / 10, np.ones(n)], axis=1)
    return np.hstack([np.stack([_path_row(b[1]) for b in sequence]), shares / 3, measures]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over the blocks of pages, with one output for each block."""

    def __init__(self):
        random, size = np.random.default_rng(3), PATHS + WORDS + OTHERS
        self.parameters = []
        for _ in range(2):
            self.parameters += [random.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32),
                                random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)]
        self.parameters += [random.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32)]

    @staticmethod
    def _run(inputs: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """States after every step, for inputs of shape (steps, pages, 4 * HIDDEN)."""
        state = memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, trace = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
        for t, given in enumerate(inputs):
            total = given + state @ turn
            gates, new = _sigmoid(total[:, :3 * HIDDEN]), np.tanh(total[:, 3 * HIDDEN:])
            entry, keep, out = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before, last = memory, state
            memory = keep * memory + entry * new
            squashed = np.tanh(memory)
            state = states[t] = out * squashed
            trace.append((entry, keep, out, new, before, last, squashed))
        return states, trace

    @staticmethod
    def _layout(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(step, page) of each row of the pages end to end, and its step when a page is read backwards."""
        sizes = [len(p) for p in pages]
        page = np.repeat(np.arange(len(pages)), sizes)
        step = np.concatenate([np.arange(n) for n in sizes])
        return step, page, np.repeat(sizes, sizes) - 1 - step

    def _forward(self, pages: list[np.ndarray]):
        rows, (step, page, back) = np.concatenate(pages), self._layout(pages)
        runs, seen = [], []
        for i, at in enumerate((step, back)):
            inputs = np.zeros((step.max() + 1, len(pages), 4 * HIDDEN), np.float32)
            inputs[at, page] = rows @ self.parameters[2 * i]
            states, trace = self._run(inputs, self.parameters[2 * i + 1])
            runs.append((at, trace))
            seen.append(states[at, page])
        seen = np.hstack(seen)
        return rows, page, runs, seen, _sigmoid(seen @ self.parameters[4] + self.parameters[5])

    def label(self, pages: list[np.ndarray]) -> np.ndarray:
        """Probability that each block of the pages, end to end, belongs to the article."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        while order:
            most = max(1, min(len(order), 16_384 // len(pages[order[-1]])))
            order, chosen = order[:-most], order[-most:]
            scores = self._forward([pages[i] for i in chosen])[-1]
            for i, own in zip(chosen, np.split(scores, np.cumsum([len(pages[i]) for i in chosen])[:-1])):
                found[i] = own
        return np.concatenate(found)

    def _gradients(self, pages: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        rows, page, runs, seen, guess = self._forward(pages)
        error = ((guess - labels) / len(labels)).astype(np.float32)
        found = []
        for i, (at, trace) in enumerate(runs):
            turn = self.parameters[2 * i + 1]
            pull = np.zeros((len(trace), len(pages), HIDDEN), np.float32)
            pull[at, page] = error[:, None] * self.parameters[4][i * HIDDEN:(i + 1) * HIDDEN]
            push, turned = np.zeros((len(trace), len(pages), 4 * HIDDEN), np.float32), np.zeros_like(turn)
            state = memory = np.zeros((len(pages), HIDDEN), np.float32)
            for t in range(len(trace) - 1, -1, -1):
                entry, keep, out, new, before, last, squashed = trace[t]
                state = state + pull[t]
                memory = memory + state * out * (1 - squashed ** 2)
                push[t] = np.hstack([memory * new * entry * (1 - entry), memory * before * keep * (1 - keep),
                                     state * squashed * out * (1 - out), memory * entry * (1 - new ** 2)])
                turned += last.T @ push[t]
                state, memory = push[t] @ turn.T, memory * keep
            found += [rows.T @ push[at, page], turned]
        return [*found, seen.T @ error, np.array([error.sum()], np.float32)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> None:
        """Adam steps on batches of pages of similar length, in a fixed random order."""
        random, first, second, step = np.random.default_rng(9), [np.zeros_like(p) for p in self.parameters], [np.zeros_like(p) for p in self.parameters], 0
        order = np.argsort([len(p) for p in pages], kind="stable")
        batches = np.array_split(order, -(-len(order) // BATCH))
        for _ in range(EPOCHS):
            for b in random.permutation(len(batches)):
                step += 1
                gradients = self._gradients([pages[i] for i in batches[b]], np.concatenate([labels[i] for i in batches[b]]))
                for p, g, m, v in zip(self.parameters, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)


def _marked(path: str) -> bool:
    """Whether semantic tags put a block into the article."""
    tags = [part.split(" ")[0] for part in path.split("/")]
    names = set(path.replace("/", " ").split())
    return bool({"article", "main"} & set(tags)) and not (_OTHER & names)


def layouts(pages: list[list[Block]]) -> Iterator[tuple[list[Block], np.ndarray]]:
    """Training pages with a label for each block: the pages as they are, and their texts in other layouts."""
    random = np.random.default_rng(13)
    prose = [b[0] for page in pages for b in page if _marked(b[1])] or [b[0] for page in pages for b in page]
    short = [b[0] for page in pages for b in page if not _marked(b[1])] or prose

    def aside(role: str, around: str) -> list[Block]:
        linked = role.split()[-1] in ("nav", "menu", "navigation", "breadcrumbs", "related", "tags", "pagination", "header", "footer")
        texts = [str(random.choice(short if linked or random.random() < 0.5 else prose)) for _ in range(random.integers(1, 6))]
        inner = str(random.choice(["", "/p ", "/li ", "/div ", "/h3 "]))
        return [(t[:random.integers(20, 400)].strip() or t, f"{around}/{role}{inner}", len(t) if linked and random.random() < 0.8 else 0) for t in texts]

    for page in pages:
        marks = np.array([_marked(b[1]) for b in page], np.float32)
        if marks.any():
            yield page, marks
        article = [b for b, m in zip(page, marks) if m] or [b for b in page if len(b[0]) > 80]
        for _ in range(LAYOUTS * bool(article)):
            body = "/html /body " + str(random.choice(["", "/div page", "/div wrapper", "/div container"]))
            home = f"{body}/{random.choice(_ARTICLE)}"
            made: list[tuple[Block, int]] = [(b, 0) for r in random.choice(_BEFORE, random.integers(0, 4)) for b in aside(str(r), body)]
            for i, (text, _, links) in enumerate(article):
                made.append(((text, f"{home}/{random.choice(_WITHIN) if i else 'h1 '}", links), 1))
                if random.random() < 0.06:
                    made += [(b, 0) for b in aside(str(random.choice(_INSIDE)), home)]
            around = home if random.random() < 0.3 else body
            made += [(b, 0) for r in random.choice(_AFTER, random.integers(0, 4)) for b in aside(str(r), around)]
            yield [b for b, _ in made], np.array([m for _, m in made], np.float32)


def learn(pages: DataFrame) -> BlockLabeller:
    """Train on whole pages, TRAINING_PAGES at most, chosen by a hash of page_id.

    Together they have at most TRAINING_BLOCKS blocks and TRAINING_CHARACTERS characters of html.  A page
    that would go beyond is left out of the training, and those after it are still tried.
    """
    chosen = pages.where("html is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_blocks = pa.array([len(blocks(html)) for html in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n_blocks], names=["page_id", "html", "n_blocks"])

    rows = pages.where("html is not null").join(F.broadcast(chosen), "page_id").select(F.col("page_id").cast("long"), "html")
    rows = scratch_table(rows.mapInArrow(sized, "page_id long, html string, n_blocks long"), "training_pages")
    sizes = rows.groupBy("page_id").agg(F.sum("n_blocks").alias("blocks"), F.sum(F.length("html")).alias("characters"))
    whole, n_blocks, n_characters = [], 0, 0
    for r in sizes.orderBy(F.xxhash64("page_id"), "page_id").collect():
        if n_blocks + r.blocks <= TRAINING_BLOCKS and n_characters + r.characters <= TRAINING_CHARACTERS:
            whole.append(r.page_id)
            n_blocks, n_characters = n_blocks + r.blocks, n_characters + r.characters
    taken = rows.where(F.col("page_id").isin(whole)).select("page_id", "html").collect()
    sample = [b for r in sorted(taken, key=lambda r: (r.page_id, r.html)) if (b := blocks(r.html))]
    model = BlockLabeller()
    if made := list(layouts(sample)):
        model.fit([describe(page) for page, _ in made], [labels for _, labels in made])
    return model


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """(page_id, url, text, n_chars): the blocks of each page's article, joined by one space.

    The whole html is read.  A null or empty page, or one without an article, has an empty text.
    Repeated rows return as often as they came; other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = [blocks(html or "") for html in part.column(2).to_pylist()]
                some = [f for f in found if f]
                texts = [""] * len(found)
                if some:
                    ends = np.cumsum([len(f) for f in some])
                    marks = iter(np.split(own.label(np.split(describe([b for f in some for b in f]), ends[:-1])) >= 0.5, ends[:-1]))
                    texts = [" ".join(b[0] for b, m in zip(f, next(marks)) if m) if f else "" for f in found]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
