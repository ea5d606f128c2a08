"""A small causal attention model over subword numbers, trained and applied in numpy.

What follows a subword is told by a few tables, one for each kind of text (languages, for
instance), counted over a whole corpus. Attention to the subwords before decides at every place
how far to trust each table. Texts are read in windows that overlap by half: the first half is
context only, so that every subword is scored once, with at least half a window before it.
"""

from __future__ import annotations

import numpy as np

#: Subwords scored in one window, with as many places before them as context.
SPAN = 24
_NEVER = np.float32(-1e9)


class Windows:
    """Texts cut into rows of :data:`SPAN` places. The window of a row is the row before it and itself.

    ``numbers`` holds the texts one after the other, none empty, each closed by ``end``. Every text
    starts on a new row, after an empty one.
    """

    def __init__(self, numbers: np.ndarray, lengths: np.ndarray, end: int):
        parts = -(-lengths // SPAN)
        first = np.cumsum(parts + 1) - parts
        places = np.arange(len(numbers)) + np.repeat(first * SPAN - np.cumsum(lengths) + lengths, lengths)
        self.before, self.after = (np.full(((parts + 1).sum(), SPAN), end) for _ in range(2))
        self.inside = np.zeros(self.before.shape, bool)
        self.before.flat[places] = np.append(end, numbers[:-1])
        self.after.flat[places] = numbers
        self.inside.flat[places] = True
        self.rows = np.flatnonzero(self.inside[:, 0])
        self.text = np.repeat(np.arange(len(lengths)), parts)


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(-1, keepdims=True)
    return x


class AttentionModel:
    """Mixes ``tables[before, after, kind]``, the probability of each subword after another, by attention."""

    def __init__(self, tables: np.ndarray, width: int = 8):
        self.size, _, self.kinds = tables.shape
        rng = np.random.default_rng(0)
        self.tables = tables.astype(np.float32).reshape(-1, self.kinds)
        self.width = width
        # What a subword asks for and says of itself; what it is found by and says to those after it.
        self.asks, self.tells = (rng.normal(0, 0.1, (self.size, width + self.kinds)).astype(np.float32) for _ in range(2))
        self.distance = np.zeros(2 * SPAN, np.float32)
        ahead = np.arange(SPAN)[:, None] + SPAN - np.arange(2 * SPAN)
        self._steps, self._ahead = np.maximum(ahead, 0), ahead < 0

    def _attend(self, asks: np.ndarray, tells: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention of each row to its window, and the share of each table; rows that are ``alone`` start a text."""
        scores = asks[..., : self.width] @ tells[..., : self.width].transpose(0, 2, 1)
        scores += np.where(self._ahead, _NEVER, self.distance[self._steps])
        scores[alone, :, :SPAN] = _NEVER
        attention = _softmax(scores)
        return attention, _softmax(attention @ tells[..., self.width :] + asks[..., self.width :])

    def log10(self, numbers: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
        """Log probability of each text; see :class:`Windows` for the arguments."""
        windows, total = Windows(numbers, lengths, end), np.zeros(len(lengths))
        for at in range(0, len(windows.rows), 64):
            rows = windows.rows[at : at + 64]
            own = slice(rows[0] - 1, rows[-1] + 1)
            tells, now = np.take(self.tells, windows.before[own], axis=0), rows - rows[0] + 1
            before, scored = windows.before[rows], windows.inside[rows]
            window = np.concatenate([tells[now - 1], tells[now]], axis=1)
            _, share = self._attend(np.take(self.asks, before, axis=0), window, ~windows.inside[rows - 1, 0])
            after = np.take(self.tables, before * self.size + windows.after[rows], axis=0)
            likely = np.einsum("bsk,bsk->bs", share, after)
            likely[~scored] = 1
            total += np.bincount(windows.text[at : at + 64], np.log10(likely).sum(1, dtype=np.float64), len(total))
        return total

    def train(self, windows: Windows, steps: int = 250, batch: int = 256, rate: float = 0.02) -> None:
        """Fit the attention by gradient steps (Adam) on random rows of ``windows``; without rows nothing changes."""
        rng, weights = np.random.default_rng(0), (self.asks, self.tells, self.distance)
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1 if len(windows.rows) else 1):
            slopes = self.slopes(windows, rng.choice(windows.rows, batch))
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for w, slope, m, s in zip(weights, slopes, mean, square, strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                w += pace * m / (np.sqrt(s) + 1e-8)

    def slopes(self, windows: Windows, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradients of the mean log probability in some rows, by ``asks``, ``tells`` and ``distance``."""
        own, scored = windows.before[rows], windows.inside[rows]
        seen = np.concatenate([windows.before[rows - 1], own], axis=1)
        asks, tells, width = self.asks[own], self.tells[seen], self.width
        attention, share = self._attend(asks, tells, ~windows.inside[rows - 1, 0])
        due = share * self.tables[own * self.size + windows.after[rows]]
        due /= due.sum(-1, keepdims=True)
        to_share = (due - share) * (scored / scored.sum())[..., None].astype(share.dtype)
        to_attention = to_share @ tells[..., width:].transpose(0, 2, 1)
        to_scores = attention * (to_attention - (attention * to_attention).sum(-1, keepdims=True))
        by_asks, by_tells, by_distance = np.zeros_like(self.asks), np.zeros_like(self.tells), np.zeros_like(self.distance)
        np.add.at(by_asks, own, np.concatenate([to_scores @ tells[..., :width], to_share], axis=2))
        back = to_scores.transpose(0, 2, 1) @ asks[..., :width], attention.transpose(0, 2, 1) @ to_share
        np.add.at(by_tells, seen, np.concatenate(back, axis=2))
        np.add.at(by_distance, self._steps, to_scores.sum(0))
        return by_asks, by_tells, by_distance


def kinds_of_text(counts: np.ndarray, kinds: int, rounds: int = 15) -> np.ndarray:
    """Log probability of each subword in each kind of text, from subword counts by text.

    A mixture of word distributions, fitted by expectation and maximisation. It starts from texts
    that are as unlike each other as possible.
    """
    overall = counts.sum(0) + 0.1
    unit = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    chosen = [int(counts.sum(1).argmax())] if len(counts) else []
    while chosen and len(chosen) < kinds:
        chosen.append(int((unit @ unit[chosen].T).max(1).argmin()))
    share = np.eye(kinds)[(unit @ unit[chosen].T).argmax(1)] if chosen else np.zeros((0, kinds))
    for _ in range(rounds):
        words = counts.T @ share + 20 * (overall / overall.sum())[:, None]
        logs = np.log(words / words.sum(0))
        share = _softmax(counts @ logs + np.log(share.sum(0) + 1))
    return logs
