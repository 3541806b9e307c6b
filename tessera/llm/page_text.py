"""Main text of web pages from a recurrent labeller of their blocks.

A page is read as the sequence of its text blocks.  A bidirectional LSTM sees each
block's tag path, hashed words and shape, together with all blocks before and after it,
and says whether it belongs to the article.  It is trained on layouts that are composed
around texts of the corpus's own pages, where the answer is known.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import escape
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

PATH_SLOTS, WORD_SLOTS, SHAPE = 96, 48, 6
INPUTS = PATH_SLOTS + WORD_SLOTS + SHAPE
HIDDEN = 16
#: Pages whose texts fill the training layouts, and layouts composed from them.
SAMPLE_PAGES = 200
LAYOUTS = 600
EPOCHS = 6

_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = {"script", "style", "template", "noscript"}
#: Tags that end an open element of the same kind, as browsers do where the end tag is left out.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BOX = set("article aside blockquote body div dl footer form header main nav ol section table ul".split())


class Blocks(HTMLParser):
    """The text blocks of a page: their tag path, text and share of linked characters."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, ...], str, float, bool]] = []
        self._open: list[tuple[str, tuple[str, ...], bool]] = []
        self._text: list[str] = []
        self._linked = 0

    def _end_block(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        if text:
            path = tuple(part for _, parts, _ in self._open for part in parts)
            self.found.append((path, text, min(1.0, self._linked / len(text)), any(main for *_, main in self._open)))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
            if tag == "p" or tag in _BOX:
                self._close({"p"})
            self._close(_CLOSES.get(tag, set()))
        elif tag in ("br", "img", "wbr"):
            self._text.append(" " if tag == "br" else "")
        if tag not in _VOID:
            own = dict(attrs)
            names = re.findall(r"[a-z]+", " ".join(own.get(k) or "" for k in ("class", "id", "role")).lower()) if own else []
            self._open.append((tag, (tag, *names), "data-main" in own))

    def _close(self, tags: set[str]) -> None:
        """End the innermost open element among ``tags``, if no box lies inside it."""
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in tags:
                del self._open[k:]
                return
            if self._open[k][0] in _BOX:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                return

    def handle_data(self, data: str) -> None:
        names = {name for name, *_ in self._open}
        if names & _UNSEEN:
            return
        self._text.append(data)
        if "a" in names:
            self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def blocks(html: str) -> list[tuple[tuple[str, ...], str, float, bool]]:
    reader = Blocks()
    reader.feed(html)
    reader.close()
    return reader.found


def _path_inputs(path: tuple[str, ...]) -> np.ndarray:
    slots = np.zeros(PATH_SLOTS)
    slots[[zlib.crc32(part.encode()) % PATH_SLOTS for part in path]] = 1
    return slots


@lru_cache(1 << 16)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_SLOTS


def block_inputs(found: list[tuple[tuple[str, ...], str, float, bool]]) -> np.ndarray:
    """One row per block: tag path, hashed words and shape."""
    n = len(found)
    rows = np.zeros((n, INPUTS), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    words = [text.lower().split(" ") for _, text, *_ in found]
    sizes = np.array([len(w) for w in words], np.int64)
    slots = np.fromiter(map(_word_slot, chain.from_iterable(words)), np.int64, sizes.sum())
    counts = np.bincount(np.repeat(np.arange(n) * WORD_SLOTS, sizes) + slots, minlength=n * WORD_SLOTS)
    rows[:, PATH_SLOTS:-SHAPE] = counts.reshape(n, WORD_SLOTS) / sizes[:, None]
    for k, (path, text, linked, _) in enumerate(found):
        if path not in paths:
            paths[path] = _path_inputs(path)
        rows[k, :PATH_SLOTS] = paths[path]
        marks = text.count(".") + text.count(",")
        rows[k, -SHAPE:] = np.log1p(len(text)) / 8, linked, marks / len(words[k]), text[0].isupper(), k / n, 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        shape = (INPUTS + HIDDEN, 4 * HIDDEN)
        self.weights = {
            "ahead": rng.normal(0, 0.1, shape).astype(np.float32),
            "back": rng.normal(0, 0.1, shape).astype(np.float32),
            "out": rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32),
        }

    def _run(self, x: np.ndarray, there: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction; blocks past a page's end leave the state at zero."""
        weights = self.weights[side]
        from_input = x @ weights[:INPUTS]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]) if side == "ahead" else range(x.shape[1] - 1, -1, -1):
            z = from_input[:, t] + h @ weights[INPUTS:]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            enter, keep, leave = np.split(gates, 3, axis=1)
            here = there[:, t, None]
            before = h, c
            c = here * (keep * c + enter * new)
            h = here * leave * np.tanh(c)
            states[:, t] = h
            steps.append((t, before, enter, keep, leave, new, c, here))
        return states, steps

    def _back(self, x: np.ndarray, d_states: np.ndarray, steps: list, side: str) -> np.ndarray:
        weights, gradient = self.weights[side], np.zeros_like(self.weights[side])
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        for t, (h, c_before), enter, keep, leave, new, c, here in reversed(steps):
            dh = (dh + d_states[:, t]) * here
            top = np.tanh(c)
            dc = (dc + dh * leave * (1 - top**2)) * here
            dz = np.concatenate(
                [dc * new * enter * (1 - enter), dc * c_before * keep * (1 - keep), dh * top * leave * (1 - leave), dc * enter * (1 - new**2)], axis=1
            )
            gradient += np.concatenate([x[:, t], h], axis=1).T @ dz
            dh, dc = dz @ weights[INPUTS:].T, dc * keep
        return gradient

    def scores(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """The chance that each block is article text, for pages padded to one length."""
        both = np.concatenate([self._run(x, there, side)[0] for side in ("ahead", "back")], axis=2)
        return _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        runs = {side: self._run(x, there, side) for side in ("ahead", "back")}
        both = np.concatenate([states for states, _ in runs.values()], axis=2)
        error = (_sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1]) - label) * there / there.sum()
        d_both = error[..., None] * self.weights["out"][:-1]
        result = {side: self._back(x, d, runs[side][1], side) for side, d in zip(runs, np.split(d_both, 2, axis=2), strict=True)}
        return result | {"out": np.r_[np.einsum("bt,bth->h", error, both), error.sum()]}

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Adam over batches of (inputs, labels) of whole pages."""
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        rng, step = np.random.default_rng(5), 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 16):
                batch = [pages[k] for k in order[at : at + 16]]
                x, there = padded([p for p, _ in batch])
                label = padded([y[:, None] for _, y in batch])[0][..., 0]
                step += 1
                for k, gradient in self.gradients(x, there, label).items():
                    first[k] += 0.1 * (gradient - first[k])
                    second[k] += 0.01 * (gradient**2 - second[k])
                    self.weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is article text; pages of like length run together."""
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        at = 0
        while at < len(order):
            size = max(1, min(256, 60_000 // max(1, len(pages[order[min(at + 255, len(order) - 1)]]))))
            group = order[at : at + size]
            x, there = padded([pages[k] for k in group])
            for k, row in zip(group, self.scores(x, there), strict=True):
                result[k] = row[: len(pages[k])] >= 0.5
            at += size
        return result


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(1, max(map(len, rows)))
    x, there = np.zeros((len(rows), longest, rows[0].shape[1]), np.float32), np.zeros((len(rows), longest), np.float32)
    for k, row in enumerate(rows):
        x[k, : len(row)], there[k, : len(row)] = row, 1
    return x, there


_ARTICLES = ["article", "main", 'div class="content"', 'div class="post-body"', 'div id="main"', 'section class="article-text"', 'div class="entry"', 'div role="main"']
#: What surrounds articles, or stands inside them without being part of them.
_OTHERS = [
    "nav", "header", "footer", "aside", "form", 'div class="menu"', 'div class="sidebar"', 'div id="footer"', 'div class="ad"', 'div class="advert sponsored"',
    'div class="promo"', 'div class="cookie-notice"', 'div class="banner consent"', 'div class="notice"', 'section class="comments"', 'div id="comments"',
    'div class="comment"', 'div class="related"', 'div class="breadcrumb"', 'div class="share social"', 'div class="newsletter signup"', 'ul class="navigation"',
    'div class="widget"', 'div class="reply reader-comment"', 'div class="header"', 'div class="disclaimer"',
]


def layout(texts: list[str], rng: random.Random) -> str:
    """A page of random build around ``texts``, whose article parts carry ``data-main``."""
    word = lambda: escape(" ".join(rng.choice(texts).split()[: rng.randint(1, 3)]))
    text = lambda: escape(rng.choice(texts))

    def other(depth: int = 0) -> str:
        opened = rng.choice(_OTHERS)
        kind = rng.random()
        if kind < 0.35:
            inside = "<ul>" + "".join(f'<li><a href="/">{word()}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
        elif kind < 0.5 and opened.split()[0] != "form":
            inside = f"<form><label>{word()}</label><input><button>{word()}</button></form>"
        elif kind < 0.6 and depth == 0:
            inside = f"<h3>{word()}</h3>" + other(1) + other(1)
        else:
            inside = "".join(f"<p>{text()}</p>" if rng.random() < 0.6 else text() for _ in range(rng.randint(1, 3)))
        return f"<{opened}>{inside}</{opened.split()[0]}>"

    def part() -> str:
        kind = rng.random()
        if kind < 0.08:
            return f"<ul data-main>{''.join(f'<li>{text()}</li>' for _ in range(rng.randint(2, 4)))}</ul>"
        if kind < 0.16:
            return f"<blockquote data-main>{text()}</blockquote>"
        if kind < 0.26:
            return f"<h2 data-main>{word()}</h2>"
        if kind < 0.36:
            return f"<p data-main><b>{text()}<br>"
        return f"<p data-main>{text()} <a href='/'>{word()}</a></p>" if kind < 0.45 else f"<p data-main>{text()}</p>"

    opened = rng.choice(_ARTICLES) if rng.random() < 0.6 else "article"
    parts = [f"<h1 data-main>{word()} {word()}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.randint(1, 9)):
        parts.append(part())
        if rng.random() < 0.12:
            parts.append(other())
    article = f"<{opened}>{''.join(parts)}</{opened.split()[0]}>"
    around = [other() for _ in range(rng.randint(1, 5))]
    around.insert(rng.randint(0, len(around)), article)
    return f"<html><head><title>{word()} {word()}</title></head><body>{''.join(around)}</body></html>"


def train(htmls: list[str], seed: int = 11) -> BlockLabeller:
    """A labeller for pages whose texts resemble those of ``htmls``."""
    texts = sorted({text for html in htmls for _, text, *_ in blocks(html)}) or ["Some text, and more of it."]
    rng = random.Random(seed)
    pages = []
    for _ in range(LAYOUTS):
        found = blocks(layout(texts, rng))
        pages.append((block_inputs(found), np.array([main for *_, main in found], np.float32)))
    labeller = BlockLabeller()
    labeller.fit(pages)
    return labeller


def main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``): the article's ``text`` and its ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out.  Character references are decoded, white space within a
    block becomes one space, and blocks are joined in page order by an empty line.

    A null or empty page, and one without an article, has an empty text.  Repeated rows
    each get their text; other columns are not read.  The labeller learns from layouts
    around texts of ``SAMPLE_PAGES`` pages, picked by a hash of their ids.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(pages["page_id"].cast("long"), "url", "html")
    picked = rows.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = rows.join(F.broadcast(picked.distinct()), "page_id", "left_semi").where("html is not null").orderBy(F.xxhash64("html")).limit(SAMPLE_PAGES)
    sent = spark.sparkContext.broadcast(train([row["html"] for row in sample.select("html").collect()]))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts: list[str] = []
            htmls = batch["html"].fillna("").tolist()
            for at in range(0, len(htmls), 256):
                found = [blocks(html) for html in htmls[at : at + 256]]
                marked = sent.value.label([block_inputs(page) for page in found])
                texts += ["\n\n".join(b[1] for b, main in zip(page, mark, strict=True) if main) for page, mark in zip(found, marked, strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": np.array([len(t) for t in texts], np.int64)})

    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
