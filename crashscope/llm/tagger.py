"""A character tagger: a bidirectional LSTM whose scores feed a CRF, in numpy."""

import numpy as np

#: Characters that the tagger tells apart; letters by lower case, digits as one, all others as one.
KNOWN = "0abcdefghijklmnopqrstuvwxyz \n\t@.+-()_%,:;/[]'\"!?#&*$|="
PAD, OTHER = 0, 1
SYMBOLS = len(KNOWN) + 2
_CODES = np.full(128, OTHER, np.int64)
for _i, _c in enumerate(KNOWN):
    _CODES[[ord(_c), ord(_c.upper())]] = _i + 2
_CODES[48:58] = _CODES[48]


def codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, _CODES[np.minimum(points, 127)], OTHER)


def _lse(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags windows of character codes, shape (windows, length), with one of ``tags`` tags each."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.hidden = hidden
        self.p = {"out": draw(2 * hidden, tags), "bias": draw(tags), "moves": draw(tags, tags)}
        for way in ("ahead", "back"):
            self.p[way + "_in"] = draw(SYMBOLS, 4 * hidden)
            self.p[way + "_in"][:, hidden : 2 * hidden] += 1
            self.p[way + "_own"] = draw(hidden, 4 * hidden)

    def _run(self, x, way, trace=None):
        """Hidden states (length, windows, hidden) of one direction; ``x`` is (length, windows)."""
        n, own, fed = self.hidden, self.p[way + "_own"], self.p[way + "_in"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((*x.shape, n), np.float32)
        # The three gates are sigmoids, which are half a tanh of half their argument plus a half.
        half = np.repeat(np.float32([0.5, 1]), [3 * n, n])
        fed, own = fed * half, own * half
        for t in range(len(x)):
            z = np.tanh(fed[x[t]] + h @ own)
            gates, new = 0.5 + 0.5 * z[:, : 3 * n], z[:, 3 * n :]
            before, old = h, c
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            out[t] = h = gates[:, 2 * n :] * squashed
            if trace is not None:
                trace.append((before, old, gates, new, squashed))
        return out

    def _run_back(self, x, way, trace, grad, grads):
        """Add the gradients of one direction, given that of its hidden states."""
        n, own = self.hidden, self.p[way + "_own"]
        dh = dc = np.zeros_like(grad[0])
        dz_all = np.empty((*x.shape, 4 * n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, old, gates, new, squashed = trace[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = dz_all[t]
            dz[:, :n] = dc * new * i * (1 - i)
            dz[:, n : 2 * n] = dc * old * f * (1 - f)
            dz[:, 2 * n : 3 * n] = dh * squashed * o * (1 - o)
            dz[:, 3 * n :] = dc * i * (1 - new**2)
            grads[way + "_own"] += before.T @ dz
            dh, dc = dz @ own.T, dc * f
        seen = (np.arange(SYMBOLS)[:, None] == x.ravel()).astype(np.float32)
        grads[way + "_in"] += seen @ dz_all.reshape(-1, 4 * n)

    def scores(self, windows, traces=(None, None)):
        """Each tag's score at each place, shape (length, windows, tags), and the hidden states."""
        x = windows.T
        ahead = self._run(x, "ahead", traces[0])
        back = self._run(x[::-1], "back", traces[1])[::-1]
        both = np.concatenate([ahead, back], axis=2)
        return both @ self.p["out"] + self.p["bias"], both

    def loss_and_grads(self, windows, tags):
        """Mean negative log-likelihood of the tag sequences, and its gradients."""
        traces = [], []
        scores, both = self.scores(windows, traces)
        moves, y = self.p["moves"], tags.T
        length, count, kinds = scores.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = scores[t] + _lse(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _lse(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        whole = _lse(alpha[-1], 1)
        each = np.exp(alpha + beta - whole[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores + beta)[1:, :, None, :] - whole[:, None, None])
        told = np.take_along_axis(scores, y[:, :, None], 2).sum() + moves[y[:-1], y[1:]].sum()
        d_scores = each
        np.put_along_axis(d_scores, y[:, :, None], np.take_along_axis(each, y[:, :, None], 2) - 1, 2)
        d_scores /= count
        grads = {name: np.zeros_like(value) for name, value in self.p.items()}
        grads["moves"] = pairs.sum(axis=(0, 1)) / count
        np.add.at(grads["moves"], (y[:-1].ravel(), y[1:].ravel()), -1 / count)
        grads["out"] = np.tensordot(both, d_scores, ([0, 1], [0, 1]))
        grads["bias"] = d_scores.sum(axis=(0, 1))
        d_both, n = d_scores @ self.p["out"].T, self.hidden
        self._run_back(windows.T, "ahead", traces[0], d_both[:, :, :n], grads)
        self._run_back(windows.T[::-1], "back", traces[1], d_both[::-1, :, n:], grads)
        return (whole.sum() - told) / count, grads

    def fit(self, windows, tags, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 0):
        """Train with Adam on random batches."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            _, grads = self.loss_and_grads(windows[chosen], tags[chosen])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            now = rate * (1 - step / (steps + 1))
            for k, g in grads.items():
                g = g * min(1, 5 / (norm + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                self.p[k] -= (now * move).astype(np.float32)
        return self

    def decode(self, windows) -> np.ndarray:
        """The most likely tag sequence of each window."""
        scores, _ = self.scores(windows)
        moves = self.p["moves"]
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            top = best[:, :1] + moves[0]
            came[t] = 0
            for tag in range(1, len(moves)):
                reached = best[:, tag : tag + 1] + moves[tag]
                came[t][reached > top] = tag
                top = np.maximum(top, reached)
            best = scores[t] + top
        tags = np.empty(windows.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(windows))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t][rows, tags[:, t]]
        return tags

