"""A character-level bidirectional LSTM with a CRF on top, trained and run in numpy."""

from __future__ import annotations

import numpy as np

Direction = list[np.ndarray]  # input table (classes x 4h), recurrent weights (h x 4h), output weights (h x tags)


class CharTagger:
    """Tags every character of fixed-length windows; arrays are (step, window)."""

    def __init__(self, classes: int, tags: int, hidden: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.4, shape).astype(np.float32)

        self.ways: list[Direction] = [[start(classes, 4 * hidden), start(hidden, 4 * hidden), start(hidden, tags)] for _ in range(2)]
        self.bias = np.zeros(tags, np.float32)
        self.steps = np.zeros((tags, tags), np.float32)

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Tag scores as (step, tag, window).

        Gates are kept in arrays of their own and results are written in place: this loop is
        nearly all of the work.
        """
        length, many = chars.shape
        size = self.hidden
        out = np.empty((length, self.tags, many), np.float32)
        part = np.empty((self.tags, many), np.float32)
        gates = [np.empty((many, size), np.float32) for _ in range(4)]
        work, tan = np.empty((many, size), np.float32), np.empty((many, size), np.float32)
        for way, (table, again, to_tags) in enumerate(self.ways):
            looked = [np.ascontiguousarray(table[:, i * size : (i + 1) * size]) for i in range(4)]
            turned = [np.ascontiguousarray(again[:, i * size : (i + 1) * size]) * np.float32(0.5) for i in range(4)]
            read = np.ascontiguousarray(to_tags.T) * np.float32(0.5)
            h, c = np.zeros((many, size), np.float32), np.zeros((many, size), np.float32)  # h is kept doubled
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                now = chars[t].astype(np.intp)
                for gate, rows, weights in zip(gates, looked, turned, strict=True):
                    np.take(rows, now, 0, out=gate, mode="clip")
                    gate += np.matmul(h, weights, out=work)
                    np.tanh(gate, out=gate)
                enter, keep, leave, new = gates
                enter += 1
                enter *= new
                keep += 1
                c *= keep
                c += enter
                c *= 0.5
                np.tanh(c, out=tan)
                leave += 1
                np.multiply(leave, tan, out=h)
                if way == 0:
                    np.matmul(read, h.T, out=out[t])
                    out[t] += self.bias[:, None]
                else:
                    out[t] += np.matmul(read, h.T, out=part)
        return out

    def _traced(self, chars: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores as (step, window, tag), and what the backward pass needs."""
        length, many = chars.shape
        size, trace = self.hidden, []
        out = np.empty((length, many, self.tags), np.float32)
        out[:] = self.bias
        for way, (table, again, to_tags) in enumerate(self.ways):
            h, c = np.zeros((many, size), np.float32), np.zeros((many, size), np.float32)
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                before = (h, c)
                a = np.tanh(table[chars[t]] + h @ again)
                gates = a[:, : 3 * size] * np.float32(0.5) + np.float32(0.5)
                c = gates[:, size : 2 * size] * c + gates[:, :size] * a[:, 3 * size :]
                tan = np.tanh(c)
                h = gates[:, 2 * size :] * tan
                out[t] += h @ to_tags
                trace.append((way, t, *before, a, gates, tan, h))
        return out, trace

    def _worth_decoding(self, scores: np.ndarray) -> np.ndarray:
        """Windows in which some run of other tags might beat tag 0 throughout.

        An upper bound: such a run gains at most the best tag at each step and the best steps
        between tags.
        """
        lift = scores[:, 1:].max(1) - scores[:, 0]
        plain = self.steps[0, 0]
        enter, leave, stay = self.steps[0, 1:].max() - plain, self.steps[1:, 0].max() - plain, self.steps[1:, 1:].max() - plain
        run = lift[0]
        most = run.copy()
        for gain in lift[1:]:
            run = np.maximum(run + stay, enter) + gain
            np.maximum(most, run, out=most)
        return np.flatnonzero((most + leave > 0) | (run > 0))

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tag of each step and window."""
        busy = self._worth_decoding(scores)
        tags = np.zeros((len(scores), scores.shape[2]), np.int8)
        if len(busy):
            e = scores[:, :, busy].transpose(0, 2, 1)
            best, back = e[0], np.empty(e.shape, np.int8)
            for t in range(1, len(e)):
                ways = best[:, :, None] + self.steps
                back[t] = ways.argmax(1)
                best = ways.max(1) + e[t]
            at = best.argmax(1)
            for t in range(len(e) - 1, -1, -1):
                tags[t, busy] = at
                at = back[t][np.arange(len(busy)), at] if t else at
        return tags

    def fit(self, chars: np.ndarray, tags: np.ndarray, rounds: int = 400, batch: int = 96, rate: float = 0.02, seed: int = 4) -> None:
        """Maximise the likelihood of the tags of all windows with Adam."""
        rng = np.random.default_rng(seed)
        weights = [*self.ways[0], *self.ways[1], self.bias, self.steps]
        firsts, seconds = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for k in range(1, rounds + 1):
            some = rng.integers(0, chars.shape[1], batch)
            pace = rate * min(1.0, 2 * (1 - k / (rounds + 1)))
            for w, m, v, g in zip(weights, firsts, seconds, self._slopes(chars[:, some], tags[:, some]), strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w += pace * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6)

    def _slopes(self, chars: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log-likelihood in the order of the weights."""
        scores, trace = self._traced(chars)
        length, many = chars.shape
        step = np.exp(self.steps)
        lift = np.exp(scores - scores.max(2, keepdims=True))
        ahead, behind = np.empty_like(lift), np.empty_like(lift)
        a = lift[0]
        for t in range(length):
            a = lift[t] * (a @ step) if t else a
            a = a / a.sum(1, keepdims=True)
            ahead[t] = a
        b = np.ones_like(a)
        behind[-1] = b
        for t in range(length - 2, -1, -1):
            b = (lift[t + 1] * b) @ step.T
            b = b / b.sum(1, keepdims=True)
            behind[t] = b
        chance = ahead * behind
        chance /= chance.sum(2, keepdims=True)
        right = np.eye(self.tags, dtype=np.float32)[tags]
        off = (right - chance) / many
        pairs = ahead[:-1, :, :, None] * step * (lift[1:] * behind[1:])[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        moved = (np.einsum("tbi,tbj->ij", right[:-1], right[1:]) - pairs.sum((0, 1))) / many

        h4 = self.hidden
        slopes = [[np.zeros_like(w) for w in way] for way in self.ways]
        later: dict[int, tuple] = {}
        for way, t, h0, c0, a, gates, tan, h in reversed(trace):
            table, again, to_tags = self.ways[way]
            dh, dc = later.get(way, (0.0, 0.0))
            dh = dh + off[t] @ to_tags.T
            slopes[way][2] += h.T @ off[t]
            i, f, o, g = gates[:, :h4], gates[:, h4 : 2 * h4], gates[:, 2 * h4 :], a[:, 3 * h4 :]
            dc = dc + dh * o * (1 - tan**2)
            da = np.concatenate([0.5 * dc * g, 0.5 * dc * c0, 0.5 * dh * tan, dc * i], 1) * (1 - a**2)
            np.add.at(slopes[way][0], chars[t], da)
            slopes[way][1] += h0.T @ da
            later[way] = (da @ again.T, dc * f)
        return [*slopes[0], *slopes[1], off.sum((0, 1)), moved]
