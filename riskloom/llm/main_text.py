"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks, each described by the elements around it
and by its text. The field labels every block as article or not, trained on
labelled pages by maximum conditional likelihood and decoded by Viterbi.
Labelled pages need no annotators: many sites mark their article, menus and
footers with elements that say so. Half of them are shown to the field without
these marks, so it also learns what articles look like on pages whose elements
only have telling class names, or none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.landmarks import ARTICLE_TAGS, OTHER_TAGS
from riskloom.llm.page_blocks import Block, page_blocks

#: Pages the field is trained on, the first by a hash of their id. More change the weights little.
TRAINING_PAGES = 400
#: Longest page text used for training.
TRAINING_CHARACTERS = 1_000_000

FEATURES = [
    "bias", "near_article", "near_other", "no_landmark", "heading", "paragraph", "item", "cell", "long", "middle", "short",
    "mostly_links", "some_links", "sentence", "commas",
]
#: What the weights are before any page is seen: landmarks mean what they say, running text is likely an article.
PRIOR = dict(near_article=3.0, near_other=-3.0, paragraph=0.6, heading=1.0, long=1.0, sentence=0.6, mostly_links=-2.5, short=-0.4)
PRIOR_CHANGE = 1.0
#: Paces at which weights are learned. Landmarks, which pages without them cannot show, adapt faster than the rest.
SCALE = np.array([3.0 if f.startswith("near") else 1.5 for f in FEATURES])


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of 0/1 ``FEATURES`` per block."""
    rows = np.zeros((len(blocks), len(FEATURES)))
    for row, block in zip(rows, blocks, strict=True):
        near, words, tags = block.place.landmark, block.text.count(" ") + 1, set(block.place.tags)
        links = block.linked / len(block.text)
        on = {
            "bias": True,
            "near_article": near == "article",
            "near_other": near == "other",
            "no_landmark": near is None,
            "heading": bool(tags & {"h1", "h2", "h3", "h4", "h5", "h6"}),
            "paragraph": bool(tags & {"p", "blockquote", "pre"}),
            "item": bool(tags & {"li", "dd", "dt"}),
            "cell": bool(tags & {"td", "th"}),
            "long": words >= 20,
            "middle": 5 <= words < 20,
            "short": words < 5,
            "mostly_links": links > 0.6,
            "some_links": 0.1 < links <= 0.6,
            "sentence": block.text[-1] in ".!?…。\"'”»",
            "commas": block.text.count(",") >= 2,
        }
        row[:] = [on[f] for f in FEATURES]
    return rows


@dataclass
class ChainField:
    """Weights of a field with the labels 0 (other) and 1 (article)."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def prior(cls) -> ChainField:
        moves = np.array([[PRIOR_CHANGE, 0.0], [0.0, PRIOR_CHANGE]])
        return cls(np.array([PRIOR.get(f, 0.0) for f in FEATURES]), moves)

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a page (Viterbi)."""
        scores = features @ self.weights
        best, back = np.array([0.0, scores[0]]), []
        for score in scores[1:]:
            steps = best[:, None] + self.moves
            back.append(steps.argmax(axis=0))
            best = steps.max(axis=0) + [0.0, score]
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1], bool)

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope of a page's log-likelihood, by forward and backward sums."""
        size = len(labels)
        local = np.stack([np.zeros(size), features @ self.weights], axis=1)
        ahead, behind = np.zeros((size, 2)), np.zeros((size, 2))
        ahead[0] = local[0]
        for t in range(1, size):
            ahead[t] = np.logaddexp(*(ahead[t - 1][:, None] + self.moves)) + local[t]
        for t in range(size - 2, -1, -1):
            behind[t] = np.logaddexp(*(self.moves + local[t + 1] + behind[t + 1]).T)
        total = np.logaddexp(*ahead[-1])
        expected = np.exp(ahead[:, 1] + behind[:, 1] - total)
        pairs = np.exp(ahead[:-1, :, None] + self.moves + (local[1:] + behind[1:])[:, None, :] - total).sum(axis=0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1].astype(int), labels[1:].astype(int)), 1)
        return features.T @ (labels - expected), seen - pairs


def train_field(pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 30, rate: float = 0.3) -> ChainField:
    """Fit a field to pages of (features, labels), drawn towards the prior; without pages it is the prior."""
    field, prior = ChainField.prior(), ChainField.prior()
    for step in range(passes if pages else 0):
        slopes = [field.gradient(x, y) for x, y in pages]
        blocks = sum(len(y) for _, y in pages)
        pull = 10 / (blocks + 10)
        pace = rate / (1 + step / 10)
        change = sum(s[0] for s in slopes) / blocks - pull * (field.weights - prior.weights)
        field.weights = field.weights + pace * SCALE**2 * change
        field.moves = field.moves + pace * (sum(s[1] for s in slopes) / blocks - pull * (field.moves - prior.moves))
    return field


def without_landmarks(features: np.ndarray) -> np.ndarray:
    """``features`` as they would be if no element said what it holds."""
    hidden = features.copy()
    hidden[:, [FEATURES.index("near_article"), FEATURES.index("near_other")]] = 0
    hidden[:, FEATURES.index("no_landmark")] = 1
    return hidden


def labelled_page(html: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Features and labels of a page that marks both its article and other parts by elements; else None.

    The labels come from the elements' tags alone, whatever their names say.
    """
    blocks = page_blocks(html)
    marks = {b.place.marking_tag for b in blocks}
    if not ARTICLE_TAGS & marks or not OTHER_TAGS & marks:
        return None
    return block_features(blocks), np.array([b.place.landmark == "article" for b in page_blocks(html, names=False)])


def train_on(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", limit: int = TRAINING_PAGES) -> ChainField:
    """Train a field on up to ``limit`` pages of a table, chosen by a hash of their ids; every other one hides its landmarks."""
    fitting = pages.where(F.length(html_column) <= TRAINING_CHARACTERS)
    fitting = fitting.select(F.xxhash64(id_column).alias("draw"), F.col(html_column).alias("html"))
    # The draws alone are sorted, at most ``limit`` of each task; then only the chosen pages are moved.
    chosen = F.broadcast(fitting.select("draw").orderBy("draw").limit(limit))
    chosen = fitting.join(chosen, "draw", "left_semi").orderBy("draw", "html").limit(limit).select("html")
    found = (labelled_page(row[0]) for row in chosen.toLocalIterator())
    labelled = [x for x in found if x is not None]
    return train_field([(without_landmarks(x) if i % 2 else x, y) for i, (x, y) in enumerate(labelled)])


def main_text(html: str, field: ChainField) -> str:
    """The article's blocks joined by empty lines; empty if the page has none."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    return "\n\n".join(b.text for b, keep in zip(blocks, field.decode(block_features(blocks)), strict=True) if keep)


def extract_main_text(pages: DataFrame, field: ChainField, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the HTML; null and empty pages have an empty text.

    A column of ``pages`` named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", field) for x in column], pa.string())

    return pages.withColumn("text", extract(html_column)).drop(*{html_column} - {"text"})


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, by a field trained on the pages that mark their parts."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    texts = extract_main_text(pages.select("page_id", "url", "html"), train_on(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
