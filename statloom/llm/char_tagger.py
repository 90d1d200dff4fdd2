"""A bidirectional LSTM over characters with CRF transitions between labels, in numpy."""

import numpy as np

SYMBOLS = 129  # ASCII, and one for everything else


def encode(texts: list[str], width: int) -> np.ndarray:
    """Symbol numbers, padded with 0 to ``width``."""
    out = np.zeros((len(texts), width), np.int64)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[:width]
        row[: len(codes)] = np.minimum(codes, SYMBOLS - 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class CharTagger:
    """Gives each character of a window one of ``labels`` labels."""

    def __init__(self, labels: int, hidden: int = 20, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"change": np.zeros((labels, labels)), "out": rng.normal(0, 0.2, (2 * hidden, labels)), "out_bias": np.zeros(labels)}
        for side in "fb":  # forward and backward; symbols enter the gates by their own rows
            self.p[f"{side}_in"] = rng.normal(0, 0.3, (SYMBOLS, 4 * hidden))
            self.p[f"{side}_in"][:, hidden : 2 * hidden] += 1
            self.p[f"{side}_own"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))

    def _run(self, side: str, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """The states at each character; with ``keep``, also what the gradient needs, many times their size."""
        n, width = x.shape
        h, c, kept, out = np.zeros((n, self.hidden)), np.zeros((n, self.hidden)), [], np.zeros((n, width, self.hidden))
        for t in range(width) if side == "f" else range(width - 1, -1, -1):
            gates = self.p[f"{side}_in"][x[:, t]] + h @ self.p[f"{side}_own"]
            i, f, o = (_sigmoid(g) for g in np.split(gates[:, : 3 * self.hidden], 3, 1))
            g = np.tanh(gates[:, 3 * self.hidden :])
            before = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            out[:, t] = h
            if keep:
                kept.append((t, *before, i, f, o, g, squashed))
        return out, kept

    def emissions(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, dict]:
        runs = {side: self._run(side, x, keep) for side in "fb"}
        states = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        return states @ self.p["out"] + self.p["out_bias"], states, runs

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the label paths ``y``, and its gradient."""
        e, states, runs = self.emissions(x, keep=True)
        n, width, k = e.shape
        change = self.p["change"]
        ahead, behind = np.zeros_like(e), np.zeros_like(e)
        ahead[:, 0] = e[:, 0]
        for t in range(1, width):
            ahead[:, t] = e[:, t] + _log_sum(ahead[:, t - 1, :, None] + change, 1)
            back = width - 1 - t
            behind[:, back] = _log_sum(change + (e[:, back + 1] + behind[:, back + 1])[:, None], 2)
        z = _log_sum(ahead[:, -1], 1)
        gold = np.eye(k)[y]
        de = (np.exp(ahead + behind - z[:, None, None]) - gold) / n
        both = np.exp(ahead[:, :-1, :, None] + change + (e + behind)[:, 1:, None] - z[:, None, None, None]).sum((0, 1))
        path = (e * gold).sum((1, 2)) + change[y[:, :-1], y[:, 1:]].sum(1)
        grad = {"change": (both - np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])) / n,
                "out": np.einsum("nth,ntk->hk", states, de), "out_bias": de.sum((0, 1))}
        dstates = de @ self.p["out"].T
        for side, dout in zip("fb", np.split(dstates, 2, 2), strict=True):
            own, d_in, d_own = self.p[f"{side}_own"], np.zeros_like(self.p[f"{side}_in"]), np.zeros_like(self.p[f"{side}_own"])
            dh = dc = np.zeros((n, self.hidden))
            for t, h0, c0, i, f, o, g, squashed in reversed(runs[side][1]):
                dh = dh + dout[:, t]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
                np.add.at(d_in, x[:, t], gates)
                d_own += h0.T @ gates
                dh, dc = gates @ own.T, dc * f
            grad[f"{side}_in"], grad[f"{side}_own"] = d_in, d_own
        return float((z - path).mean()), grad

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 2) -> "CharTagger":
        """Adam over shuffled batches, with a falling rate."""
        rng, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        steps = epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for start in range(0, len(x), batch):
                rows = order[start : start + batch]
                _, grad = self.loss(x[rows], y[rows])
                step += 1
                for name, g in grad.items():
                    g = np.clip(g, -5, 5)
                    m[name] = 0.9 * m[name] + 0.1 * g
                    v[name] = 0.99 * v[name] + 0.01 * g * g
                    scale = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                    self.p[name] -= scale * m[name] / (np.sqrt(v[name] / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest label path of each window."""
        e = self.emissions(x)[0]
        n, width, _ = e.shape
        best, came = e[:, 0], []
        for t in range(1, width):
            ways = best[:, :, None] + self.p["change"]
            came.append(ways.argmax(1))
            best = ways.max(1) + e[:, t]
        path = np.zeros((n, width), np.int64)
        path[:, -1] = best.argmax(1)
        for t in range(width - 2, -1, -1):
            path[:, t] = came[t][np.arange(n), path[:, t + 1]]
        return path
