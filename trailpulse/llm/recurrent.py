"""A small bidirectional gated recurrent network in numpy, trained by backpropagation through time.

Steps are looked up in one or more tables, whose rows already hold the input to the
gates; their sum enters the network.  Arrays run over steps, direction, gate unit and sequence,
so that thousands of sequences advance together.  Id 0 of the first table pads a
sequence: its update gate is shut, and the state passes through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SHUT = 30.0


@dataclass
class Network:
    """tables: one (6 * hidden, size) array for each kind of input; recurrent: (2, 3 * hidden, hidden); head: what reads the states."""

    tables: list[np.ndarray]
    recurrent: np.ndarray
    head: list[np.ndarray]

    @property
    def hidden(self) -> int:
        return self.recurrent.shape[2]

    @property
    def arrays(self) -> list[np.ndarray]:
        return [*self.tables, self.recurrent, *self.head]


def new_network(sizes: list[int], hidden: int, head: list[tuple[int, ...]], seed: int) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = Network([draw(6 * hidden, size, scale=0.3 / len(sizes)) for size in sizes], draw(2, 3 * hidden, hidden, scale=0.5 / hidden**0.5), [draw(*shape, scale=0.1) for shape in head])
    _shut_padding(net)
    return net


def _shut_padding(net: Network) -> None:
    pad = net.tables[0][:, 0].reshape(2, 3, -1)
    pad[:] = 0
    pad[:, 0] = _SHUT


def _inputs(net: Network, ids: list[np.ndarray], step: int, out: np.ndarray, more: np.ndarray) -> None:
    """Gate inputs of a step: forwards for the first direction, counted from the end for the second."""
    half = 3 * net.hidden
    for way, at in ((0, step), (1, len(ids[0]) - 1 - step)):
        rows = slice(way * half, way * half + half)
        np.take(net.tables[0][rows], ids[0][at], axis=1, out=out[way], mode="clip")
        for table, other in zip(net.tables[1:], ids[1:]):
            np.take(table[rows], other[at], axis=1, out=more[way], mode="clip")
            out[way] += more[way]


def states(net: Network, ids: list[np.ndarray], trace: list | None = None) -> np.ndarray:
    """States of all steps (steps, 2 * hidden, sequences) for ids of (steps, sequences).

    Gates are piecewise linear.  All steps write to the same few arrays, unless ``trace`` collects
    what training needs.
    """
    steps, count = ids[0].shape
    size = net.hidden
    out = np.empty((steps, 2, size, count), dtype=np.float32)
    given, more, gates = (np.empty((2, 3 * size, count), dtype=np.float32) for _ in range(3))
    now = np.zeros((2, size, count), dtype=np.float32)
    fresh = np.empty_like(now)
    for step in range(steps):
        _inputs(net, ids, step, given, more)
        for way in (0, 1):
            np.matmul(net.recurrent[way], now[way], out=gates[way])
            given[way, : 2 * size] += gates[way, : 2 * size]
        open_, new = given[:, : 2 * size], gates[:, 2 * size :]
        open_ *= np.float32(0.25)
        open_ += np.float32(0.5)
        np.clip(open_, 0, 1, out=open_)
        keep, reset = open_[:, :size], open_[:, size:]
        np.multiply(new, reset, out=fresh)
        fresh += given[:, 2 * size :]
        np.tanh(fresh, out=fresh)
        if trace is not None:
            trace.append((now.copy(), keep.copy(), reset.copy(), new.copy(), fresh.copy()))
        now -= fresh
        now *= keep
        now += fresh
        out[step, 0], out[steps - 1 - step, 1] = now[0], now[1]
    return out.reshape(steps, 2 * size, count)


def _slope(gate: np.ndarray) -> np.ndarray:
    return np.float32(0.25) * ((gate > 0) & (gate < 1))


def gradients(net: Network, ids: list[np.ndarray], trace: list, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the tables and recurrent weights, given those of all states."""
    steps, count = ids[0].shape
    size = net.hidden
    wanted = wanted.reshape(steps, 2, size, count)
    recurrent, back = np.zeros_like(net.recurrent), np.zeros((2, size, count), dtype=np.float32)
    given = np.empty((2, steps, 3 * size, count), dtype=np.float32)
    for step in range(steps - 1, -1, -1):
        before, keep, reset, new, fresh = trace[step]
        back[0] += wanted[step, 0]
        back[1] += wanted[steps - 1 - step, 1]
        d_fresh = back * (1 - keep) * (1 - fresh**2)
        d_keep = back * (before - fresh) * _slope(keep)
        d_reset = d_fresh * new * _slope(reset)
        inner = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
        recurrent += np.matmul(inner, before.transpose(0, 2, 1))
        back = back * keep + np.matmul(net.recurrent.transpose(0, 2, 1), inner)
        outer = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
        given[0, step], given[1, steps - 1 - step] = outer[0], outer[1]
    rows = given.transpose(1, 3, 0, 2).reshape(steps * count, 6 * size)
    tables = []
    for table, used in zip(net.tables, ids):
        flat = used.reshape(-1)
        order = np.argsort(flat, kind="stable")
        kinds, first = np.unique(flat[order], return_index=True)
        grad = np.zeros_like(table)
        grad[:, kinds] = np.add.reduceat(rows[order], first, axis=0).T
        tables.append(grad)
    return [*tables, recurrent]


class Adam:
    """Adaptive moment steps on the arrays of a network; ``decay`` draws the tables towards zero."""

    def __init__(self, net: Network, rate: float, decay: float = 0.0):
        self.net, self.rate, self.decay, self.count = net, rate, decay, 0
        self.means = [np.zeros_like(a) for a in net.arrays]
        self.squares = [np.zeros_like(a) for a in net.arrays]

    def step(self, grads: list[np.ndarray], scale: float = 1.0) -> None:
        self.count += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        clip = min(1.0, 5.0 / (norm + 1e-9))
        rate = self.rate * scale * (1 - 0.999**self.count) ** 0.5 / (1 - 0.9**self.count)
        for array, grad, mean, square in zip(self.net.arrays, grads, self.means, self.squares):
            grad = grad * clip
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            array -= rate * mean / (np.sqrt(square) + 1e-8)
        for table in self.net.tables:
            table *= 1 - self.rate * self.decay * scale
        _shut_padding(self.net)
