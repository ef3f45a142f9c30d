"""A small causal self-attention language model over subword ids, trained and run in numpy.

Ids come in blocks. A block's places attend to themselves and everything before
them in their own block and the one before it, so context windows overlap by
half and each id is scored once. The next id's group is predicted first, then
the id within its group. Both start from counted probabilities of pairs of
neighbours, which the attention state multiplies.

Ids are numbered by frequency. The frequent ones have a symbol of their own.
All others share the last symbol and lie in a square: after that symbol the
model predicts the id's row and then its column, from their counts and the
attention state. As inputs they add what is learned for their row and column.

Weights of attention and of the output are normalised powers max(u, e)^8 with
u = 1 + score / 8, which follow exp(score) at a third of its cost in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS = 32
PER_GROUP = 32
SYMBOLS = GROUPS * PER_GROUP
OTHER = SYMBOLS - 1  # ids from here on share this symbol
SIDE = 224  # rows and columns of the square of ids without a symbol
WIDTH = 16
BLOCK = 16
LEAST = np.float32(0.05)


def _power(u: np.ndarray) -> np.ndarray:
    """max(u, LEAST)^8 in place."""
    np.maximum(u, LEAST, out=u)
    for _ in range(3):
        np.multiply(u, u, out=u)
    return u


@dataclass
class PairChances:
    """Smoothed chances of the next symbol's group, and of the symbol within it, after each symbol.

    ``row`` and ``column`` are those of an id without a symbol of its own.
    """

    group: np.ndarray
    inside: np.ndarray
    row: np.ndarray
    column: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, others: np.ndarray) -> PairChances:
        """``counts``: how often symbol j follows symbol i. Unseen pairs borrow from the symbols' totals.

        ``others``: how often each id without a symbol occurs.
        """
        single = counts.sum(0) + 0.1
        single /= single.sum()
        kinds = np.maximum((counts > 0).sum(1, keepdims=True), 1)
        chance = ((counts + kinds * single) / (counts.sum(1, keepdims=True) + kinds)).reshape(SYMBOLS, GROUPS, PER_GROUP)
        group = chance.sum(2)
        inside = (chance / group[:, :, None]).reshape(-1, PER_GROUP)
        square = np.zeros(SIDE * SIDE)
        square[: len(others)] = others + 0.5
        square = square.reshape(SIDE, SIDE)
        row = square.sum(1, keepdims=True)
        column = square / np.maximum(row, 0.5)
        return cls(*(x.astype(np.float32) for x in (group, inside, row[:, 0] / max(row.sum(), 0.5), column)))


def initial_weights(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    zeros = lambda *shape: np.zeros(shape, np.float32)
    return {
        "now": draw(0.3, SYMBOLS, WIDTH),
        "before": draw(0.3, SYMBOLS, WIDTH),
        "place": zeros(BLOCK, 2 * BLOCK),
        "match": draw(0.02, WIDTH, WIDTH),
        "mix": draw(0.1, WIDTH, WIDTH),
        "up": draw(WIDTH**-0.5, WIDTH, WIDTH),
        "down": draw(0.1, WIDTH, WIDTH),
        "group": zeros(WIDTH, GROUPS),
        "inside": zeros(GROUPS, WIDTH, PER_GROUP),
        "now_row": draw(0.1, SIDE, WIDTH),
        "now_column": draw(0.1, SIDE, WIDTH),
        "row": zeros(WIDTH, SIDE),
        "column": zeros(WIDTH, SIDE),
    }


def _windows(x: np.ndarray) -> np.ndarray:
    """Each block's rows after those of the block before it, as a view of all rows."""
    return np.lib.stride_tricks.sliding_window_view(x, 2 * BLOCK, axis=0)[::BLOCK].transpose(0, 2, 1)


def _summed(like: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Add up the rows of ``values`` that belong to the same row of a table shaped as ``like``."""
    out = np.zeros_like(like)
    if len(at):
        order = np.argsort(at.astype(np.uint16), kind="stable")
        own = at[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        out[own[first]] = np.add.reduceat(values.take(order, 0), first, axis=0)
    return out


def _square(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the ids without a symbol, and their rows and columns."""
    places = np.flatnonzero(ids >= OTHER)
    return places, *np.divmod(ids[places] - OTHER, SIDE)


_CAUSAL = (np.arange(2 * BLOCK) <= np.arange(BLOCK, 2 * BLOCK)[:, None]).astype(np.float32)


class AttentionModel:
    """Pair chances, which are counted, and weights, which are trained."""

    def __init__(self, pairs: PairChances, weights: dict[str, np.ndarray]):
        self.pairs, self.weights = pairs, weights

    def _hidden(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """States of all blocks but the first, with what the gradients need.

        A place matches others by a bilinear form of their embeddings, which is
        one head's query and key product; values are mixed after summing.
        """
        w, flat = self.weights, np.minimum(ids.ravel(), OTHER)
        x = w["now"].take(flat, 0)
        places, row, column = _square(ids.ravel())
        x[places] += w["now_row"][row] + w["now_column"][column]
        x[1:] += w["before"].take(flat[:-1], 0)
        late, near = x[BLOCK:], _windows(x)
        q = (late @ w["match"]).reshape(-1, BLOCK, WIDTH)
        u = q @ near.transpose(0, 2, 1)
        u += w["place"] + 1
        a = _power(u if not self.training else u.copy())
        a *= _CAUSAL
        total = (a.reshape(-1, 2 * BLOCK) @ np.ones(2 * BLOCK, np.float32)).reshape(-1, BLOCK, 1)
        c = a @ near
        c /= total
        if self.training:
            a /= total
        seen = late + c.reshape(-1, WIDTH) @ w["mix"]
        up = seen @ w["up"]
        np.maximum(up, 0, out=up)
        return x, q, u, a, c, seen, up, seen + up @ w["down"]

    training = False

    def log_chance(self, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target, the id after the same place of ``ids``.

        ``ids`` has blocks as rows; the first only gives context and has no targets.
        """
        return self._scores(self._hidden(ids)[-1], ids[1:].ravel(), targets.ravel())[0].reshape(targets.shape)

    def _scores(self, h: np.ndarray, last: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        w, pairs = self.weights, self.pairs
        last = np.minimum(last, OTHER)
        group, inside = np.divmod(np.minimum(targets, OTHER), PER_GROUP)
        ones = np.ones(GROUPS, np.float32)
        z = h @ w["group"]
        z += 1
        u = np.maximum(z, LEAST) if self.training else None
        z = _power(z)
        z *= pairs.group.take(last, 0)
        chance = z[np.arange(len(h)), group] / (z @ ones)
        if self.training:
            d_group = self._against(z, u, group)
            to_h, to_inside = d_group @ w["group"].T, np.zeros_like(w["inside"])
        order = np.argsort(group.astype(np.uint8), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(GROUPS + 1))
        near, row, spot = h.take(order, 0), (last * GROUPS + group)[order], inside[order]
        y = np.empty((len(h), PER_GROUP), np.float32)
        for g in range(GROUPS):
            np.matmul(near[cuts[g] : cuts[g + 1]], w["inside"][g], out=y[cuts[g] : cuts[g + 1]])
        y += 1
        u = np.maximum(y, LEAST) if self.training else None
        y = _power(y)
        y *= pairs.inside.take(row, 0)
        chance[order] *= y[np.arange(len(h)), spot] / (y @ ones[:PER_GROUP])
        places, row, column = _square(targets)
        seen = h.take(places, 0)
        further = {}
        for name, at, counted in (("row", row, pairs.row), ("column", column, pairs.column.take(row, 0))):
            v = seen @ w[name]
            v += 1
            v_before = np.maximum(v, LEAST) if self.training else None
            v = _power(v)
            v *= counted
            chance[places] *= v[np.arange(len(v)), at] / v.sum(1)
            if self.training:
                dv = self._against(v, v_before, at)
                to_h[places] += dv @ w[name].T
                further[name] = seen.T @ dv
        if not self.training:
            return (np.log(chance),)
        dy = self._against(y, u, spot)
        back = np.empty_like(near)
        for g in range(GROUPS):
            part = slice(cuts[g], cuts[g + 1])
            np.matmul(dy[part], w["inside"][g].T, out=back[part])
            np.matmul(near[part].T, dy[part], out=to_inside[g])
        to_h[order] += back
        return np.log(chance), to_h, {"group": h.T @ d_group, "inside": to_inside, **further}

    @staticmethod
    def _against(weight: np.ndarray, u: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Gradient of -log of the target's share of ``weight`` with respect to u, which is LEAST or more."""
        share = weight * (8 / weight.sum(1, keepdims=True))
        share[np.arange(len(share)), target] -= 8
        share /= u
        share *= u > LEAST
        return share

    def gradients(self, ids: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over all blocks but the first."""
        self.training = True
        w = self.weights
        x, q, u, a, c, seen, up, h = self._hidden(ids)
        near = _windows(x)
        _, dh, d_output = self._scores(h, ids[1:].ravel(), targets.ravel())
        self.training = False
        d_up = (dh @ w["down"].T) * (up > 0)
        d_seen = dh + d_up @ w["up"].T
        dc = (d_seen @ w["mix"].T).reshape(c.shape)
        da = dc @ near.transpose(0, 2, 1)
        da -= np.einsum("bij,bij->bi", da, a)[:, :, None]
        du = 8 * a
        du *= da
        du /= np.maximum(u, LEAST)
        du *= u > LEAST
        dq = (du @ near).reshape(-1, WIDTH)
        d_near = du.transpose(0, 2, 1) @ q + a.transpose(0, 2, 1) @ dc
        dx = np.zeros_like(x)
        dx[BLOCK:] += d_seen + dq @ w["match"].T + d_near[:, BLOCK:].reshape(-1, WIDTH)
        dx[:-BLOCK] += d_near[:, :BLOCK].reshape(-1, WIDTH)
        flat = np.minimum(ids.ravel(), OTHER)
        places, row, column = _square(ids.ravel())
        found = {
            "now": _summed(w["now"], flat, dx),
            "before": _summed(w["before"], flat[:-1], dx[1:]),
            "now_row": _summed(w["now_row"], row, dx[places]),
            "now_column": _summed(w["now_column"], column, dx[places]),
            "place": du.sum(0),
            "match": x[BLOCK:].T @ dq,
            "mix": c.reshape(-1, WIDTH).T @ d_seen,
            "up": seen.T @ d_up,
            "down": up.T @ dh,
            **d_output,
        }
        return {name: g / targets.size for name, g in found.items()}


class Trainer:
    """Adam steps on one model's weights."""

    def __init__(self, model: AttentionModel, rate: float):
        self.model, self.rate, self.step = model, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def learn(self, ids: np.ndarray, targets: np.ndarray) -> None:
        """One step on a row of neighbouring blocks and the ids that follow each place."""
        self.step += 1
        rate = np.float32(self.rate * np.sqrt(1 - 0.98**self.step) / (1 - 0.9**self.step))
        for name, g in self.model.gradients(ids, targets).items():
            m, v = self.first[name], self.second[name]
            m += np.float32(0.1) * (g - m)
            v += np.float32(0.02) * (g * g - v)
            self.model.weights[name] -= rate * m / (np.sqrt(v) + np.float32(1e-7))
