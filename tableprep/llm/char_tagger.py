"""A character tagger in numpy: a bidirectional LSTM scores tags for every
character and a conditional random field picks the best sequence of them.

Small enough to train on the driver in seconds from a bounded sample of
labelled spans, and to travel inside a task's closure.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Span = tuple[int, int, str]
WINDOW = 96
STRIDE = 48


def characters(text: str) -> np.ndarray:
    """A small code per character: digits share one, as do letters in either case
    outside a-z; ASCII marks keep their own."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < 128, points, 1)
    return np.where((codes >= 48) & (codes < 58), 48, codes).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags are 0 for outside and, for kind k, 2k + 1 (its first character) and 2k + 2 (inside)."""

    def __init__(self, kinds: Sequence[str], size: int = 16, hidden: int = 20, seed: int = 0) -> None:
        rng, tags = np.random.default_rng(seed), 2 * len(kinds) + 1
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.kinds, self.rng = list(kinds), rng
        self.w = {"emb": draw(128, size) * 4, "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32),
                  "next": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.w[f"{side}x"], self.w[f"{side}h"] = draw(size, 4 * hidden), draw(hidden, 4 * hidden)
            self.w[f"{side}0"] = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)

    def _lstm(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        n, steps, _ = x.shape
        size = self.w[f"{side}h"].shape[0]
        h = c = np.zeros((n, size), np.float32)
        into, out, kept = x @ self.w[f"{side}x"] + self.w[f"{side}0"], np.empty((n, steps, size), np.float32), []
        for t in range(steps):
            z = into[:, t] + h @ self.w[f"{side}h"]
            i, f, o = (_sigmoid(z[:, k * size:(k + 1) * size]) for k in (0, 1, 3))
            g, before, last = np.tanh(z[:, 2 * size:3 * size]), c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = out[:, t] = o * tc
            kept.append((i, f, g, o, before, tc, last))
        return out, kept

    def _lstm_back(self, side: str, x: np.ndarray, kept: list, grad: np.ndarray, g: dict) -> np.ndarray:
        dh = dc = np.zeros_like(grad[:, 0])
        dz = np.empty((*grad.shape[:2], 4 * grad.shape[2]), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            i, f, c_in, o, before, tc, last = kept[t]
            dh = dh + grad[:, t]
            dc = dc + dh * o * (1 - tc * tc)
            dz[:, t] = np.concatenate([dc * c_in * i * (1 - i), dc * before * f * (1 - f), dc * i * (1 - c_in * c_in),
                                       dh * tc * o * (1 - o)], axis=1)
            g[f"{side}h"] += last.T @ dz[:, t]
            dh, dc = dz[:, t] @ self.w[f"{side}h"].T, dc * f
        flat = dz.reshape(-1, dz.shape[2])
        g[f"{side}x"] += x.reshape(-1, x.shape[2]).T @ flat
        g[f"{side}0"] += flat.sum(0)
        return dz @ self.w[f"{side}x"].T

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        x = self.w["emb"][codes]
        ahead, kept_f = self._lstm("f", x)
        back, kept_b = self._lstm("b", x[:, ::-1])
        both = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return both @ self.w["out"] + self.w["bias"], (x, both, kept_f, kept_b)

    def _step(self, codes: np.ndarray, tags: np.ndarray) -> dict:
        """Gradient of the negative log likelihood of the tag sequences."""
        scores, (x, both, kept_f, kept_b) = self._scores(codes)
        n, steps, k = scores.shape
        move, g = self.w["next"], {name: np.zeros_like(w) for name, w in self.w.items()}
        a, b = np.empty_like(scores), np.zeros_like(scores)
        a[:, 0] = scores[:, 0]
        for t in range(1, steps):
            a[:, t] = scores[:, t] + _log_sum(a[:, t - 1, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            b[:, t] = _log_sum(move + (scores[:, t + 1] + b[:, t + 1])[:, None, :], 2)
        total = _log_sum(a[:, -1], 1)
        d = np.exp(a + b - total[:, None, None])
        np.put_along_axis(d, tags[:, :, None], np.take_along_axis(d, tags[:, :, None], 2) - 1, 2)
        for t in range(1, steps):
            pair = a[:, t - 1, :, None] + move + (scores[:, t] + b[:, t] - total[:, None])[:, None, :]
            g["next"] += np.exp(pair).sum(0)
        np.subtract.at(g["next"], (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        d = (d / n).astype(np.float32)
        g["next"] /= n
        g["out"], g["bias"] = both.reshape(-1, both.shape[2]).T @ d.reshape(-1, k), d.sum((0, 1))
        dh = d @ self.w["out"].T
        half = dh.shape[2] // 2
        dx = self._lstm_back("f", x, kept_f, dh[:, :, :half], g)
        dx = dx + self._lstm_back("b", x[:, ::-1], kept_b, dh[:, ::-1, half:], g)[:, ::-1]
        np.add.at(g["emb"], codes.ravel(), dx.reshape(-1, dx.shape[2]))
        return g

    def fit(self, examples: Sequence[tuple[str, Sequence[Span]]], rounds: int = 7, batch: int = 64, rate: float = 0.01) -> CharTagger:
        """Train with Adam on texts of at most WINDOW characters and their spans."""
        codes, tags = np.full((len(examples), WINDOW), 32), np.zeros((len(examples), WINDOW), np.int64)
        for row, (text, spans) in enumerate(examples):
            codes[row, :len(text[:WINDOW])] = characters(text[:WINDOW])
            for start, end, kind in spans:
                tags[row, start:end] = 2 * self.kinds.index(kind) + 2
                tags[row, start:start + 1] -= 1
        first = {k: np.zeros_like(w) for k, w in self.w.items()}
        second, t = {k: np.zeros_like(w) for k, w in self.w.items()}, 0
        for turn in range(rounds):
            order = self.rng.permutation(len(examples))
            for rows in (order[at:at + batch] for at in range(0, len(order), batch)):
                t += 1
                for k, g in self._step(codes[rows], tags[rows]).items():
                    g = np.clip(g, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    pace = rate * (1 - turn / rounds) * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)
                    self.w[k] = (self.w[k] - pace).astype(np.float32)
        return self

    def _best(self, codes: np.ndarray) -> np.ndarray:
        scores, _ = self._scores(codes)
        n, steps, _ = scores.shape
        best, came, tags = scores[:, 0], [], np.empty((n, steps), np.int64)
        for t in range(1, steps):
            options = best[:, :, None] + self.w["next"]
            came.append(options.argmax(1))
            best = options.max(1) + scores[:, t]
        tags[:, -1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            tags[:, t - 1] = came[t - 1][np.arange(n), tags[:, t]]
        return tags

    def tag(self, texts: Sequence[str], starts: Sequence[Sequence[int]], batch: int = 1024) -> list[list[Span]]:
        """Spans of each text, found in the windows that begin at ``starts``.

        Windows overlap, so a span may be seen several times, also cut off at an
        edge: sightings of one kind that overlap are joined, and where kinds
        disagree the longer span stays.
        """
        windows = [(i, at) for i, own in enumerate(starts) for at in own]
        seen: list[list[Span]] = [[] for _ in texts]
        for block in (windows[k:k + batch] for k in range(0, len(windows), batch)):
            codes = np.full((len(block), WINDOW), 32)
            for row, (i, at) in enumerate(block):
                part = texts[i][at:at + WINDOW]
                codes[row, :len(part)] = characters(part)
            for (i, at), tags in zip(block, self._best(codes)):
                for start in np.flatnonzero(tags % 2 == 1).tolist():
                    end = start + 1
                    while end < WINDOW and tags[end] == tags[start] + 1:
                        end += 1
                    seen[i].append((at + start, min(at + end, len(texts[i])), self.kinds[tags[start] // 2]))
        return [reconcile(spans) for spans in seen]


def reconcile(spans: Sequence[Span]) -> list[Span]:
    """Join overlapping sightings of a kind, then let longer spans beat others."""
    joined: list[Span] = []
    for start, end, kind in sorted(spans, key=lambda s: (s[2], s[0])):
        if joined and joined[-1][2] == kind and start < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]), kind)
        else:
            joined.append((start, end, kind))
    kept: list[Span] = []
    end_so_far = -1
    for span in sorted(joined, key=lambda s: (s[0], s[0] - s[1])):
        if span[0] >= end_so_far:
            kept.append(span)
        elif span[1] - span[0] > kept[-1][1] - kept[-1][0]:
            kept[-1] = span
        end_so_far = kept[-1][1]
    return kept
