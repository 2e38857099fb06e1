"""A character tagger in numpy: a bidirectional LSTM scores labels, a CRF makes them a sequence.

Each direction reads a window of characters; its states give every character a score per label, and
learned transition scores decide which labels may follow each other.
"""

from __future__ import annotations

import numpy as np

KNOWN = 128  # ASCII characters stand for themselves, all others share one symbol
BLANK = KNOWN + 1


def symbols(texts: list[str], width: int) -> np.ndarray:
    """Texts of at most ``width`` characters as rows of symbols, filled up with BLANK."""
    out = np.full((len(texts), width), BLANK, dtype=np.int64)
    for row, text in zip(out, texts, strict=True):
        row[:len(text)] = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), KNOWN)
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def crf_loss(scores: np.ndarray, moves: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of label rows, and its slopes by ``scores`` and ``moves``."""
    rows, steps, kinds = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, steps):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
    for t in range(steps - 2, -1, -1):
        behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)
    by_score = np.exp(ahead + behind - total[:, None, None])
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None])
    by_move = pairs.sum(axis=(0, 1))
    row, step = np.arange(rows)[:, None], np.arange(steps)
    own = scores[row, step, labels].sum() + moves[labels[:, :-1], labels[:, 1:]].sum()
    by_score[row, step, labels] -= 1
    np.subtract.at(by_move, (labels[:, :-1], labels[:, 1:]), 1)
    return (total.sum() - own) / rows, by_score / rows, by_move / rows


def best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest label row for each row of scores (Viterbi's algorithm)."""
    rows, steps, _ = scores.shape
    best, came = scores[:, 0], np.zeros(scores.shape, dtype=np.int64)
    for t in range(1, steps):
        paths = best[:, :, None] + moves
        came[:, t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[:, t]
    out = np.empty((rows, steps), dtype=np.int64)
    out[:, -1] = best.argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        out[:, t - 1] = came[np.arange(rows), t, out[:, t]]
    return out


class Tagger:
    """Weights of the network: ``read`` (by symbol), ``keep`` (by state), ``score`` and ``moves``."""

    def __init__(self, labels: int, states: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.states = states
        self.weights = {
            "read": rng.normal(0, 0.3, (2, BLANK + 1, 4 * states)),
            "keep": rng.normal(0, states**-0.5, (2, states, 4 * states)),
            "score": rng.normal(0, states**-0.5, (2 * states, labels)),
            "moves": np.zeros((labels, labels)),
        }
        self.weights["read"][:, :, states:2 * states] += 1.0  # remember by default

    def _run(self, chars: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Label scores of every character; ``trace`` takes what the slopes need."""
        n, (rows, steps) = self.states, chars.shape
        keep, both = self.weights["keep"], np.stack([chars, chars[:, ::-1]])
        state = cell = np.zeros((2, rows, n), dtype=keep.dtype)
        states = np.empty((steps, 2, rows, n), dtype=keep.dtype)
        for t in range(steps):
            read = np.stack([self.weights["read"][d, both[d, :, t]] for d in (0, 1)])
            sums = read + state @ keep
            gates = 1 / (1 + np.exp(-np.clip(sums[..., :3 * n], -30, 30)))
            new = np.tanh(sums[..., 3 * n:])
            take, hold, show = gates[..., :n], gates[..., n:2 * n], gates[..., 2 * n:]
            before, earlier = cell, state
            cell = hold * cell + take * new
            bent = np.tanh(cell)
            state = show * bent
            states[t] = state
            if trace is not None:
                trace.append((take, hold, show, new, before, earlier, bent, both[:, :, t]))
        seen = np.concatenate([states[:, 0], states[::-1, 1]], axis=2).transpose(1, 0, 2)
        if trace is not None:
            trace.append(seen)
        return seen @ self.weights["score"]

    def slopes(self, chars: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The loss on labelled rows and its slope by every weight."""
        trace: list = []
        scores, n = self._run(chars, trace), self.states
        loss, by_score, by_move = crf_loss(scores, self.weights["moves"], labels)
        seen = trace.pop()
        out = {name: np.zeros_like(w) for name, w in self.weights.items()}
        out["moves"] = by_move
        out["score"] = np.einsum("bts,btl->sl", seen, by_score)
        by_seen = (by_score @ self.weights["score"].T).transpose(1, 0, 2)
        by_state = np.stack([by_seen[..., :n], by_seen[::-1, :, n:]], axis=1)
        later = later_cell = np.zeros_like(by_state[0])
        for t in range(len(trace) - 1, -1, -1):
            take, hold, show, new, before, earlier, bent, read = trace[t]
            own = by_state[t] + later
            own_cell = later_cell + own * show * (1 - bent**2)
            by_sum = np.concatenate([own_cell * new * take * (1 - take), own_cell * before * hold * (1 - hold),
                                     own * bent * show * (1 - show), own_cell * take * (1 - new**2)], axis=2)
            out["keep"] += earlier.transpose(0, 2, 1) @ by_sum
            for d in (0, 1):
                np.add.at(out["read"][d], read[d], by_sum[d])
            later, later_cell = by_sum @ self.weights["keep"].transpose(0, 2, 1), own_cell * hold
        return loss, out

    def fit(self, chars: np.ndarray, labels: np.ndarray, rounds: int = 8, rows: int = 32, speed: float = 0.01) -> None:
        """Learn from labelled rows, ``rows`` at a time, in ``rounds`` passes over all of them."""
        rng, step = np.random.default_rng(5), 0
        moment, spread = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        for turn in range(rounds):
            order = rng.permutation(len(chars))
            for at in range(0, len(order), rows):
                step += 1
                _, slopes = self.slopes(chars[order[at:at + rows]], labels[order[at:at + rows]])
                length = np.sqrt(sum((s**2).sum() for s in slopes.values()))
                for name, slope in slopes.items():
                    slope = slope * min(1.0, 5.0 / max(length, 1e-9))
                    moment[name] = 0.9 * moment[name] + 0.1 * slope
                    spread[name] = 0.999 * spread[name] + 0.001 * slope**2
                    self.weights[name] -= (speed * (1 - turn / rounds) * (moment[name] / (1 - 0.9**step))
                                           / (np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-8))

    def label(self, chars: np.ndarray, forbidden: np.ndarray) -> np.ndarray:
        """The likeliest labels of every row; ``forbidden`` marks moves that never happen."""
        return best_labels(self._run(chars), np.where(forbidden, -1e4, self.weights["moves"]))
