"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the page."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import sliced
from shelfwise.llm.page_templates import labelled_pages

#: Elements whose content is never text, of which those that hold no elements end at their own closing tag only.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "annotation", "annotation-xml"}
RAW = {"script", "style", "iframe"}
#: Elements that can stand in the head of a page; any other one, and any text, ends it.
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on within a block; every other tag starts a new one.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr"
    " math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub msup msubsup"
    " munder mover munderover mmultiscripts mprescripts mtable mtr mtd annotation annotation-xml".split()
)
MARKUP = re.compile(
    # A quote opens a value only right after an equals sign; elsewhere it is a stray character.
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

Block = tuple[str, tuple[str, ...], int]


def leaf_blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order: text, elements around it, characters of link text.

    Character references are decoded and white space becomes single spaces.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    at = linked = links = hidden = 0

    def leave(depth: int) -> None:
        nonlocal links, hidden
        for name, _ in stack[depth:]:
            links -= name == "a"
            hidden -= name in HIDDEN
        del stack[depth:]

    while at <= len(page):
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if stack and stack[-1][0] == "head" and text.strip():
            leave(len(stack) - 1)
        if text and not hidden:
            if not parts or not any(map(str.strip, parts)):
                path = tuple(names for _, names in stack)
            parts.append(text)
            linked += len(text) if links else 0
        name = tag[2].lower() if tag and tag[2] else ""
        if not tag or name and name not in INLINE:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, path, linked))
            parts, linked = [], 0
        if not tag:
            break
        at = max(tag.end(), at + 1)
        if tag[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), len(stack))
            leave(depth)
            continue
        if name and name not in IN_HEAD and stack and stack[-1][0] == "head":
            leave(len(stack) - 1)
        if name == "br":
            parts.append(" ")
        elif name and name not in VOID and not tag[3].endswith("/"):
            if name == "body":
                leave(next((k for k, (n, _) in enumerate(stack) if n == "head"), len(stack)))
            elif name not in INLINE:  # a paragraph ends where the next block starts
                leave(next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == "p"), len(stack)))
            words = WORD.findall(" ".join(NAMES.findall(tag[3])).lower()) if tag[3] else []
            stack.append((name, " ".join([f"<{name}>", *words])))
            links += name == "a"
            hidden += name in HIDDEN
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
    return blocks


def path_features(path: tuple[str, ...]) -> set[str]:
    """Names around a block, told apart by whether they stand inside or outside an article element."""
    found, inside = set(), "out"
    for element in path:
        names = element.split()
        found.update(f"{inside} {name}" for name in names)
        found.update(names)
        if names[0] in ("<article>", "<main>"):
            inside = "in"
    found.update(f"last {name}" for name in (path[-1].split() if path else ["none"]))
    return found


def text_features(text: str, linked: int) -> tuple[str, ...]:
    return (
        f"length {min(len(text), 1000).bit_length()}",
        f"linked {min(4, 4 * linked // len(text))}",
        f"ends {text[-1] if text[-1] in '.!?:,|' else 'other'}",
        "sign" if "©" in text or "rights reserved" in text else "no sign",
    )


def nearby_features(shapes: list[tuple[str, ...]]) -> list[list[str]]:
    """What each block's text looks like, and what those of the blocks before and after it do."""
    edge = ("edge",)
    around = zip([edge, *shapes[:-1]], shapes, [*shapes[1:], edge])
    return [[*(f"before {f}" for f in before), *own, *(f"after {f}" for f in after)] for before, own, after in around]


@dataclass
class MainTextModel:
    """Weights of the two labels' log odds by feature, and of passing from one label to the next."""

    weights: dict[str, float]
    passing: np.ndarray
    #: Whether the texts before and after a block count too.
    nearby: bool = False
    #: For pages none of whose names this model knows, such as those with made-up class names.
    unnamed: MainTextModel | None = None
    paths: dict[tuple[str, ...], float] = field(default_factory=dict)
    telling: dict[str, bool] = field(default_factory=dict)

    def tells(self, element: str) -> bool:
        """Whether an element has a name that pages with telling names have, and others lack."""
        if element not in self.telling:
            if len(self.telling) > 50_000:
                self.telling.clear()
            self.telling[element] = any(name in self.weights and name not in self.unnamed.weights for name in element.split())
        return self.telling[element]

    def odds(self, path: tuple[str, ...], features: Iterable[str]) -> float:
        if path not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            self.paths[path] = sum(self.weights.get(f, 0.0) for f in path_features(path))
        return self.paths[path] + sum(self.weights.get(f, 0.0) for f in features)

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labelling of the whole page (Viterbi): which blocks are main text."""
        (stay_out, enter), (leave, stay_in) = self.passing.tolist()
        out = inside = 0.0
        back: list[tuple[bool, bool]] = []
        features = [text_features(text, linked) for text, _, linked in blocks]
        features = nearby_features(features) if self.nearby else features
        for (_, path, _), near in zip(blocks, features):
            from_in_to_out, from_in_to_in = inside + leave > out + stay_out, inside + stay_in > out + enter
            back.append((from_in_to_out, from_in_to_in))
            out, inside = max(inside + leave, out + stay_out), max(inside + stay_in, out + enter) + self.odds(path, near)
        label, labels = inside > out, []
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        if self.unnamed and not any(self.tells(element) for _, path, _ in blocks for element in path):
            return "\n".join(text for (text, _, _), main in zip(blocks, self.unnamed.labels(blocks)) if main)
        return "\n".join(text for (text, _, _), main in zip(blocks, self.labels(blocks)) if main)


@cache
def fit_main_text(pages: int = 400, rounds: int = 100) -> MainTextModel:
    """A model for pages whose names tell what their parts are, and one for all others, each of ``pages`` labelled pages."""
    model = fit_labels(labelled_pages(pages), rounds)
    model.unnamed = fit_labels(labelled_pages(pages, named=False), rounds, nearby=True)
    return model


def fit_labels(pages: list[str], rounds: int, nearby: bool = False) -> MainTextModel:
    """Maximise the conditional likelihood of the labels of labelled pages."""
    sequences, labels = [], []
    for page in pages:
        blocks, marks = [], []
        around = 0
        for text, path, linked in leaf_blocks(page):
            marked = around > 0 or text[0] == "\x01"
            around += text.count("\x01") - text.count("\x02")
            if text := text.strip("\x01\x02 "):
                blocks.append((text, path, min(linked, len(text))))
                marks.append(not marked)
        if blocks:
            near = [text_features(t, n) for t, _, n in blocks]
            near = nearby_features(near) if nearby else near
            sequences.append([path_features(p) | set(f) for (_, p, _), f in zip(blocks, near)])
            labels.append(marks)
    index = {f: k for k, f in enumerate(sorted({f for s in sequences for fs in s for f in fs}))}
    length = max(map(len, sequences))
    order = [(i, t, index[f]) for i, s in enumerate(sequences) for t, fs in enumerate(s) for f in fs]
    page_of, place, feature = np.array(order).T
    cell = page_of * length + place
    real = np.zeros((len(sequences), length), bool)
    truth = np.zeros((len(sequences), length), int)
    for i, marks in enumerate(labels):
        real[i, : len(marks)], truth[i, : len(marks)] = True, marks
    weights, passing = np.zeros(len(index)), np.zeros((2, 2))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, passing)]
    counted = np.zeros((2, 2))
    np.add.at(counted, (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)
    for step in range(1, rounds + 1):
        odds = np.bincount(cell, weights[feature], real.size).reshape(real.shape)
        single, pairs = _marginals(odds, real, passing)
        slopes = [np.bincount(feature, (truth - single).ravel()[cell], len(index)) - 0.5 * weights, counted - pairs - 0.5 * passing]
        for value, slope, (mean, square) in zip((weights, passing), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return MainTextModel({f: float(weights[k]) for f, k in index.items()}, passing, nearby)


def _marginals(odds: np.ndarray, real: np.ndarray, passing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's chance of being main text, and the expected number of each passage (forward-backward)."""
    pages, length = odds.shape
    local = np.stack([np.zeros_like(odds), odds], axis=2)
    forward, backward = local.copy(), np.zeros_like(local)
    for t in range(1, length):
        forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + passing, axis=1)
    for t in range(length - 2, -1, -1):
        onward = np.logaddexp.reduce(passing + (local[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
        backward[:, t] = np.where(real[:, t + 1, None], onward, 0)
    both = forward + backward
    single = np.exp(both[:, :, 1] - np.logaddexp(both[:, :, 0], both[:, :, 1])) * real
    total = np.logaddexp.reduce(both[:, 0], axis=1)
    joint = forward[:, :-1, :, None] + passing + (local + backward)[:, 1:, None] - total[:, None, None, None]
    return single, np.exp(joint[real[:, 1:]]).sum(axis=0)


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page (``html``).

    The page is cut into leaf blocks, the model labels them together, and the
    main ones are joined in page order by line breaks.  Null and empty pages and
    pages without main text give an empty text; unclosed and cut-off markup is
    read as far as it goes; repeated rows stay; other columns are ignored.
    """
    model = model or fit_main_text()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            texts = [model.main_text(page.as_py()) for page in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).selectExpr("page_id", "url", "text", "cast(length(text) as long) AS n_chars")
