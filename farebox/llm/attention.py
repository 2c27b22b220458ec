"""A small causal self-attention model over token ids, in NumPy.

Each position attends to itself and the positions before it, weighted by content and distance,
and the outcome predicts the next id in two steps: its class, then its place in the class, so a
prediction costs twice the square root of the vocabulary. Ids are classed by how common they
are in all texts, and those counts are where the output biases start. Ids that no text has
share one entry evenly, so the probabilities of all ids add up to one.
"""

from __future__ import annotations

import numpy as np

WIDTH = 32
CONTEXT, SCORED = 16, 32
# What predictions weigh lies within this bound, so sums of exponentials neither overflow nor vanish.
BOUND = np.float32(60)


class AttentionModel:
    def __init__(self, counts: np.ndarray, seed: int = 7):
        """``counts``: how often each id occurs; the last id also stands before a text."""
        seen = np.flatnonzero(counts)
        order = seen[np.argsort(-counts[seen], kind="stable")]
        self.unseen = len(counts) - len(seen)
        self.entry = np.full(len(counts), len(order), np.int32)
        self.entry[order] = np.arange(len(order))
        self.start = int(self.entry[-1])
        self.size = int(np.ceil(np.sqrt(len(order) + 1)))
        classes = -(-(len(order) + 1) // self.size)
        share = np.full(classes * self.size, 1e-9)
        share[: len(order)] = counts[order]
        share[len(order)] = 0.5 if self.unseen else 1e-9
        share = (share / share.sum()).reshape(classes, self.size)
        dice = np.random.default_rng(seed)
        normal = lambda *shape: dice.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
        self.weights = {
            "embed": dice.normal(0, 1, (len(order) + 1, WIDTH)).astype(np.float32),
            # Side by side: what a position asks for, is found by, passes on, and adds itself.
            "parts": np.concatenate([normal(WIDTH, WIDTH) for _ in range(4)], axis=1),
            "distance": np.zeros(CONTEXT + SCORED, np.float32),
            "class": normal(WIDTH, classes) * 0.1,
            "class_bias": np.log(share.sum(1)).astype(np.float32),
            "place": normal(classes, WIDTH, self.size) * 0.1,
            "place_bias": np.log(share / share.sum(1, keepdims=True)).astype(np.float32),
        }

    def _attention(self, query: np.ndarray, key: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
        """Weights of the positions (last axis) for the last positions (second axis); ``first``
        is where each row's text begins."""
        asked, held = query.shape[1], key.shape[1]
        back = np.arange(held - asked, held)[:, None] - np.arange(held)
        bias = np.where(back >= 0, self.weights["distance"][np.clip(back, 0, None)], np.float32(-1e9))
        score = query @ key.transpose(0, 2, 1)
        score *= np.float32(WIDTH**-0.5)
        score += bias
        if first is not None and first.any():
            score += np.where(np.arange(held) < first[:, None], np.float32(-1e9), np.float32(0))[:, None]
        np.minimum(score, BOUND, out=score)
        np.exp(score, out=score)
        score /= _row_sums(score) + np.float32(1e-30)
        return score

    def _by_class(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """The positions of the entries class by class, their places in that order, and each class's part of it."""
        kind, place = np.divmod(entries, self.size)
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        edges = np.searchsorted(kind[order], np.arange(len(self.weights["class_bias"]) + 1))
        return order, place[order], [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(np.diff(edges))]

    def _places(self, flat: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
        """What each place in its class weighs, for rows that lie class by class."""
        out = np.empty((len(flat), self.size), flat.dtype)
        for c, part in parts:
            np.matmul(flat[part], self.weights["place"][c], out=out[part])
            out[part] += self.weights["place_bias"][c]
        return out

    def train(self, windows: np.ndarray, epochs: int = 3, rate: float = 0.01, batch: int = 64) -> None:
        """Fit to windows of entries (a row each); every entry is predicted from those before it."""
        w, step = self.weights, 0
        moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in w.items()}
        total = epochs * -(-len(windows) // batch)
        for epoch in range(epochs):
            order = np.random.default_rng(epoch).permutation(len(windows))
            for start in range(0, len(order), batch):
                rows = windows[order[start : start + batch]]
                step += 1
                pace = rate * (1 - (step - 1) / total) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                for name, slope in self._slopes(rows[:, :-1], rows[:, 1:]).items():
                    mean, square = moments[name]
                    mean *= np.float32(0.9)
                    mean += np.float32(0.1) * slope
                    square *= np.float32(0.99)
                    slope *= slope
                    slope *= np.float32(0.01)
                    square += slope
                    np.sqrt(square, out=slope)
                    slope += np.float32(1e-8)
                    np.divide(mean, slope, out=slope)
                    slope *= np.float32(pace)
                    w[name] -= slope

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()], dtype=np.float32)

    def put(self, flat: np.ndarray) -> None:
        """Take over the weights of ``flat``, from a model of the same counts."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        for (name, old), new in zip(self.weights.items(), np.split(flat, ends[:-1])):
            self.weights[name] = new.reshape(old.shape).copy()

    def _split(self, mixed: np.ndarray, shape: tuple[int, ...]) -> list[np.ndarray]:
        """Query, key, value and own part of each position."""
        return [mixed[:, i : i + WIDTH].reshape(*shape, WIDTH) for i in range(0, 4 * WIDTH, WIDTH)]

    def _slopes(self, given: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        w, n, slopes = self.weights, given.size, {}
        x = w["embed"][given.ravel()]
        q, k, v, own = self._split(x @ w["parts"], given.shape)
        a = self._attention(q, k)
        h = a @ v
        h += own
        flat, target = np.maximum(h, 0, out=h).reshape(n, -1), wanted.ravel()
        error = _slope_at(flat @ w["class"] + w["class_bias"], target // self.size)
        slopes["class"], slopes["class_bias"] = flat.T @ error, error.sum(0)
        back = error @ w["class"].T
        order, place, parts = self._by_class(target)
        sorted_flat, sorted_back = flat[order], np.empty_like(flat)
        error = _slope_at(self._places(sorted_flat, parts), place)
        slopes["place"], slopes["place_bias"] = np.zeros_like(w["place"]), np.zeros_like(w["place_bias"])
        for c, part in parts:
            np.matmul(sorted_flat[part].T, error[part], out=slopes["place"][c])
            np.matmul(error[part], w["place"][c].T, out=sorted_back[part])
            slopes["place_bias"][c] = error[part].sum(0)
        back[order] += sorted_back
        back *= flat > 0
        back = back.reshape(h.shape)
        score = back @ v.transpose(0, 2, 1)
        score *= a
        score -= a * _row_sums(score)
        far = np.subtract.outer(np.arange(given.shape[1]), np.arange(given.shape[1]))
        slopes["distance"] = np.bincount(np.clip(far, 0, None).ravel(), score.sum(0).ravel(), len(w["distance"])).astype(np.float32)
        score *= np.float32(WIDTH**-0.5)
        mixed = np.concatenate([score @ k, score.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ back, back], axis=-1).reshape(n, -1)
        slopes["parts"] = x.T @ mixed
        cells = (given.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
        slopes["embed"] = np.bincount(cells, (mixed @ w["parts"].T).ravel(), w["embed"].size).astype(np.float32).reshape(w["embed"].shape)
        for slope in slopes.values():
            slope /= np.float32(n)
        return slopes

    def freeze(self) -> None:
        """Work out each entry's query, key, value and own part once, for scoring."""
        mixed = self._split(self.weights["embed"] @ self.weights["parts"], (-1,))
        self.tables = {name: part.copy() for name, part in zip(("query", "key", "value", "own"), mixed)}

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each whole sequence of ids.

        Windows overlap by ``CONTEXT`` positions; each id is scored in one of them.
        """
        sizes = np.array([len(t) for t in texts])
        blocks = -(-sizes // SCORED)
        if not blocks.sum():
            return np.zeros(len(texts))
        # Texts in whole blocks, each behind a block of start marks.
        begins = (np.cumsum(blocks + 1) - blocks) * SCORED
        entries = np.full((blocks + 1).sum() * SCORED + 1, self.start, np.int32)
        used = np.repeat(begins, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = np.concatenate(texts)
        entries[used] = self.entry[ids]
        text = np.repeat(np.arange(len(texts)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        ends = begins[text] + (number + 1) * SCORED
        # The id at p is predicted from p - 1 and before.
        given = entries[ends[:, None] - 1 - np.arange(CONTEXT + SCORED, 0, -1)]
        wanted = entries[ends[:, None] - np.arange(SCORED, 0, -1)]
        out = np.zeros(wanted.shape, np.float32)
        for s in range(0, len(given), 256):
            part = slice(s, s + 256)
            out[part] = self._log(given[part], wanted[part], np.where(number[part] == 0, CONTEXT, 0))
        inside = np.arange(SCORED) < (sizes[text] - number * SCORED)[:, None]
        scores = np.bincount(text, np.where(inside, out, 0).sum(1, dtype=np.float64), len(texts))
        if self.unseen:
            new = np.bincount(np.repeat(np.arange(len(texts)), sizes), self.entry[ids] == len(self.weights["embed"]) - 1, len(texts))
            scores -= new * np.log(self.unseen)
        return scores / np.log(10)

    def _log(self, given: np.ndarray, wanted: np.ndarray, first: np.ndarray) -> np.ndarray:
        w, t, target = self.weights, self.tables, wanted.ravel()
        h = t["own"][given[:, -SCORED:]]
        for s in range(0, len(given), 64):
            part = given[s : s + 64]
            h[s : s + 64] += self._attention(t["query"][part[:, -SCORED:]], t["key"][part], first[s : s + 64]) @ t["value"][part]
        flat = np.maximum(h, 0, out=h).reshape(wanted.size, -1)
        out = _log_softmax_at(flat @ w["class"] + w["class_bias"], target // self.size)
        order, place, parts = self._by_class(target)
        out[order] += _log_softmax_at(self._places(flat[order], parts), place)
        return out.reshape(wanted.shape)


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; for short rows a product is faster than ``sum``."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), x.dtype)).reshape(*x.shape[:-1], 1)


def _slope_at(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The softmax of each row, less one at its column."""
    np.exp(np.clip(x, -BOUND, BOUND, out=x), out=x)
    x /= _row_sums(x)
    x[np.arange(len(x)), column] -= 1
    return x


def _log_softmax_at(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    np.clip(x, -BOUND, BOUND, out=x)
    chosen = x[np.arange(len(x)), column]
    return chosen - np.log(_row_sums(np.exp(x, out=x))[:, 0])
