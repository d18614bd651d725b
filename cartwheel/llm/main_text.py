"""Extract the main text of web pages with a decision tree over their text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.labelled_pages import PAGES
from cartwheel.llm.page_blocks import features, page_blocks

Tree = float | tuple[int, float, "Tree", "Tree"]


def without_marks(pages: str) -> str:
    """The same pages where none says which part is its article."""
    return re.sub(r"(</?)(article|main)\b", r"\1div", pages)


def labelled_blocks(pages: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and label (1 for main text) of each block of the labelled pages."""
    rows, labels = [], []
    for page in pages.strip("\n").split("\n\n"):
        lines = page.split("\n")
        found = features(page_blocks("\n".join(line[1:] for line in lines)))
        if len(found) != len(lines):
            raise ValueError(f"{len(lines)} labels for {len(found)} blocks of the page that starts with {lines[0]!r}")
        rows += found
        labels += [line[0] == "+" for line in lines]
    return np.array(rows), np.array(labels, float)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 4) -> Tree:
    """Split where the Gini impurity falls most: (feature, threshold, tree at or below it, tree above)."""
    share = labels.mean()
    if not depth or share in (0, 1):
        return float(share)
    best = None
    for feature, column in enumerate(rows.T):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            low = column <= threshold
            impurity = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, threshold, low
    if best is None:
        return float(share)
    _, feature, threshold, low = best
    return feature, float(threshold), grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def learn_tree(pages: str = PAGES) -> Tree:
    """A tree whose root asks whether a page marks its article.

    Where one does, the marks say most. For the others the same pages are learnt
    without these marks, so that words and link density of neighbours decide.
    """
    pages = pages.strip("\n")
    rows, labels = labelled_blocks(f"{pages}\n\n{without_marks(pages)}")
    marked = rows[:, 0] == 1
    return 0, 0.5, grow_tree(rows[~marked], labels[~marked]), grow_tree(rows[marked], labels[marked])


default_tree = lru_cache(maxsize=1)(learn_tree)


def is_main(tree: Tree, row: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree >= 0.5


def main_text(html: str | None, tree: Tree) -> str:
    blocks = page_blocks(html)
    return "\n".join(b.text for b, row in zip(blocks, features(blocks)) if is_main(tree, row))


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Per row of `pages`: page_id, url and text, the blocks of the main text in
    page order, one to a line.

    A null or empty page, or one without main text, gives an empty text. Pages
    are read whole, also where they are cut off or tags are left open. Other
    columns are ignored.
    """
    tree = tree or default_tree()

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            texts = pa.array([main_text(x.as_py(), tree) for x in t["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([t["page_id"], t["url"], texts], ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(
        batches, "page_id long, url string, text string")
