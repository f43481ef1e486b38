"""Main text of web pages, by a recurrent network that labels each text block.

A bidirectional LSTM reads a page's blocks in order, so every decision takes in
the whole page.  The network is small and learns from generated pages when it
is first needed; the same seed always gives the same weights.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.page_blocks import PATH_SLOTS, WIDTH, WORDINGS, ExamplePages, blocks, vectors, word_scores
from shoplens.llm.rows import add_columns, table, texts

HIDDEN = 16
EXAMPLES = 2_400
EPOCHS = 8
BATCH = 48
# Places for blocks, padding included, that are worked on at once; a longer page is run alone.
MOST_PLACES = 2**15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (time, page, feature), and which places are filled."""
    longest = max(len(p) for p in pages)
    stacked = np.zeros((longest, len(pages), pages[0].shape[1]), dtype=np.float32)
    filled = np.zeros((longest, len(pages)), dtype=np.float32)
    for i, page in enumerate(pages):
        stacked[: len(page), i], filled[: len(page), i] = page, 1
    return stacked, filled


class Direction:
    """One LSTM layer over sequences; padding leaves its state as it is."""

    def __init__(self, random: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.weights = {
            "in": random.normal(0, 0.15, (WIDTH, 4 * hidden)).astype(np.float32),
            "back": random.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32),
            "bias": np.repeat(np.array([0, 1, 0, 0], dtype=np.float32), hidden),
        }

    def forward(self, x: np.ndarray, filled: np.ndarray, keep: list | None = None) -> np.ndarray:
        w, n = self.weights, self.hidden
        state = cell = np.zeros((x.shape[1], n), dtype=np.float32)
        driven = x @ w["in"] + w["bias"]
        states = np.zeros((*x.shape[:2], n), dtype=np.float32)
        for t in range(len(x)):
            z = driven[t] + state @ w["back"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            enter, stay, leave = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            on = filled[t][:, None]
            after = on * (stay * cell + enter * new) + (1 - on) * cell
            shown = np.tanh(after)
            if keep is not None:
                keep.append((state, cell, enter, stay, leave, new, shown, on))
            state, cell = on * leave * shown + (1 - on) * state, after
            states[t] = state
        return states

    def backward(self, x: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        total = {name: np.zeros_like(value) for name, value in w.items()}
        d_state = d_cell = np.zeros_like(kept[0][0])
        d_driven = np.zeros((*x.shape[:2], 4 * self.hidden), dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            state, cell, enter, stay, leave, new, shown, on = kept[t]
            d_out = slope[t] + d_state
            d_after = d_cell + d_out * on * leave * (1 - shown**2)
            through = on * d_after
            d_z = np.concatenate(
                [through * new * enter * (1 - enter), through * cell * stay * (1 - stay),
                 d_out * on * shown * leave * (1 - leave), through * enter * (1 - new**2)], axis=1,
            )
            d_driven[t] = d_z
            total["back"] += state.T @ d_z
            d_state = d_z @ w["back"].T + (1 - on) * d_out
            d_cell = through * stay + (1 - on) * d_after
        flat = d_driven.reshape(-1, d_driven.shape[2])
        total["in"] = x.reshape(-1, x.shape[2]).T @ flat
        total["bias"] = flat.sum(axis=0)
        return total


class BlockLabeller:
    """Gives each block of a page the probability that it belongs to the article."""

    def __init__(self, seed: int = 0, hidden: int = HIDDEN):
        random = np.random.default_rng(seed)
        self.word_scores = word_scores()
        self._ways = [Direction(random, hidden), Direction(random, hidden)]
        self._out = {
            "states": random.normal(0, 0.2, 2 * hidden).astype(np.float32),
            "block": np.zeros(WIDTH, dtype=np.float32),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def _run(self, x: np.ndarray, filled: np.ndarray, kept: tuple[list, list] | None = None):
        onward = self._ways[0].forward(x, filled, kept and kept[0])
        back = self._ways[1].forward(x[::-1], filled[::-1], kept and kept[1])[::-1]
        states = np.concatenate([onward, back], axis=2)
        return states, _sigmoid(states @ self._out["states"] + x @ self._out["block"] + self._out["bias"])

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, seed: int = 0) -> None:
        """Gradient descent with a rate per weight (Adam) on the cross-entropy of all blocks."""
        random = np.random.default_rng(seed)
        groups = [self._ways[0].weights, self._ways[1].weights, self._out]
        moments = [{k: [np.zeros_like(v), np.zeros_like(v)] for k, v in g.items()} for g in groups]
        step, steps = 0, epochs * (len(pages) // BATCH + 1)
        by_length = np.argsort([len(p) for p in pages], kind="stable")
        batches = [by_length[i : i + BATCH] for i in range(0, len(pages), BATCH)]
        for _ in range(epochs):
            for b in random.permutation(len(batches)):
                x, filled = _padded([pages[i] for i in batches[b]])
                wanted = _padded([labels[i][:, None] for i in batches[b]])[0][:, :, 0]
                kept: tuple[list, list] = ([], [])
                states, guess = self._run(x, filled, kept)
                error = (guess - wanted) * filled / filled.sum()
                slope = error[:, :, None] * self._out["states"]
                n = self._ways[0].hidden
                slopes = [
                    self._ways[0].backward(x, kept[0], slope[:, :, :n]),
                    self._ways[1].backward(x[::-1], kept[1], slope[::-1, :, n:]),
                    {"states": np.einsum("tb,tbh->h", error, states), "block": np.einsum("tb,tbf->f", error, x), "bias": error.sum(keepdims=True)[0]},
                ]
                step += 1
                rate = 0.01 * (1 - 0.9 * step / steps)
                for group, moment, found in zip(groups, moments, slopes, strict=True):
                    for name, value in group.items():
                        mean, square = moment[name]
                        mean += 0.1 * (found[name] - mean)
                        square += 0.01 * (found[name] ** 2 - square)
                        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page one number per block; pages of similar length are run together, within ``MOST_PLACES``."""
        found = [np.empty(0, dtype=np.float32)] * len(pages)
        order = [int(i) for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        while order:
            # The longest page left decides how many fit beside it.
            together = min(4 * BATCH, max(1, MOST_PLACES // len(pages[order[-1]])))
            part, order = order[-together:], order[:-together]
            _, guess = self._run(*_padded([pages[i] for i in part]))
            for column, i in enumerate(part):
                found[i] = guess[: len(pages[i]), column]
        return found


def labelled_examples(count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Block vectors and labels of generated pages.

    A part of the blocks comes without figures, so that the network relies on
    where text stands and what it says more than on what it looks like.
    """
    source, random, pages, labels = ExamplePages(seed), np.random.default_rng(seed), [], []
    for _ in range(count):
        page, article = source.page()
        found, own = blocks(page), set(article)
        pages.append(vectors(found, word_scores()))
        pages[-1][random.random(len(found)) < 0.4, PATH_SLOTS + WORDINGS : -1] = 0
        labels.append(np.array([b.text in own for b in found], dtype=np.float32))
    return pages, labels


@lru_cache(maxsize=2)
def trained_labeller(examples: int = EXAMPLES, seed: int = 0) -> BlockLabeller:
    """A labeller that has learnt from ``examples`` generated pages."""
    labeller = BlockLabeller(seed)
    labeller.fit(*labelled_examples(examples, seed))
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """The article text of each page: its blocks, one per line."""
    cut = [blocks(page) for page in pages]
    chosen = labeller.probabilities([vectors(c, labeller.word_scores) for c in cut])
    return ["\n".join(b.text for b, p in zip(c, ps, strict=True) if p >= 0.5) for c, ps in zip(cut, chosen, strict=True)]


def extract_text(pages: DataFrame, labeller: Broadcast, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text`` from the whole ``html``, and ``n_chars``, its code points.

    NULL or empty markup, or a page without an article, gives an empty text.
    """

    def make(batch):
        found = main_texts(texts(batch, "html"), labeller.value)
        return [found, [len(t) for t in found]]

    return add_columns(pages, make, "text string, n_chars long", keep)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of a data folder."""
    labeller = spark.sparkContext.broadcast(trained_labeller())
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, labeller, keep=["page_id", "url"])
