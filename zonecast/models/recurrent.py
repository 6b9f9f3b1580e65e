"""A stacked LSTM regressor for one zone's 14-step input sequences, in NumPy.

Two LSTM layers of 64 units (gate order input, forget, cell, output), dropout
between the layers while training, and a linear head on the last step's
output.  Training is full batch: an epoch sums the gradients of all of the
zone's sequences, part by part, for one step of Adam at 1e-3 on mean squared
error.  It stops after ``patience`` epochs without a 1e-5 gain in training loss.
Inputs and target are standardised by the caller's statistics.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np

SEQUENCES_AT_ONCE = 256   # enough for fast matrix products, with states that stay near the processor


@dataclass
class LSTMRegressor:
    weights: list[np.ndarray]       # per layer: W_ih (D, 4H), W_hh (H, 4H), b (4H,)
    head: tuple[np.ndarray, float]  # w (H,), b
    hidden: int
    room: dict[tuple, np.ndarray] = field(default_factory=dict, repr=False, compare=False)

    @staticmethod
    def init(n_inputs: int, hidden: int, layers: int, rng: np.random.Generator,
             dtype=np.float32) -> "LSTMRegressor":
        k = 1.0 / np.sqrt(hidden)
        weights = []
        for layer in range(layers):
            d = n_inputs if layer == 0 else hidden
            weights += [rng.uniform(-k, k, (d, 4 * hidden)).astype(dtype),
                        rng.uniform(-k, k, (hidden, 4 * hidden)).astype(dtype),
                        (rng.uniform(-k, k, 4 * hidden) + rng.uniform(-k, k, 4 * hidden)).astype(dtype)]
        head = (rng.uniform(-k, k, hidden).astype(dtype), float(rng.uniform(-k, k)))
        return LSTMRegressor(weights, head, hidden)

    @property
    def layers(self) -> int:
        return len(self.weights) // 3

    def _array(self, *use, dtype=None) -> np.ndarray:
        """Memory for one use, (name, *shape), that later parts and epochs write again: fresh memory costs time.

        It starts at a multiple of 64 bytes, as whole cache lines are read and written faster.
        """
        if use not in self.room:
            dtype = np.dtype(dtype or self.weights[0].dtype)
            size = int(np.prod(use[1:])) * dtype.itemsize
            raw = np.empty(size + 64, np.uint8)
            start = -raw.ctypes.data % 64
            self.room[use] = raw[start:start + size].view(dtype).reshape(use[1:])
        return self.room[use]

    def _joined(self) -> list[np.ndarray]:
        """Per layer the weights of earlier state, input and bias side by side, (4H, H + D + 1), sigmoid gates first."""
        order = _sigmoids_first(self.hidden)
        return [np.ascontiguousarray(np.vstack([w_hh, w_ih, b[None]]).T[order])
                for w_ih, w_hh, b in zip(self.weights[::3], self.weights[1::3], self.weights[2::3])]

    def forward(self, x: np.ndarray, masks=None, joined: list[np.ndarray] | None = None):
        """x (N, T, D) -> predictions (N,), plus the cache for backprop.

        Inside, arrays are (step, unit, sequence), so that each gate of a step is one block of memory.
        The three sigmoid gates come first, the cell gate last.
        """
        n, t_len, _ = x.shape
        h_dim = self.hidden
        inp = x.transpose(1, 2, 0)
        cache = []
        # products go to memory that is still in the processor's cache
        sums, cell = self._array("gate sums", 4 * h_dim, n), self._array("cell", h_dim, n)
        for layer, w in enumerate(joined or self._joined()):
            # sigmoid(z) = (1 + tanh(z / 2)) / 2, so one tanh serves all gates
            w = np.concatenate([w[:3 * h_dim] * w.dtype.type(0.5), w[3 * h_dim:]])
            # a step's earlier state, its input and a one for the bias
            seen = self._array(f"seen {layer}", t_len + 1, w.shape[1], n)
            if layer and masks is not None:
                np.multiply(inp, masks[layer - 1], out=seen[:-1, h_dim:-1])
            else:
                seen[:-1, h_dim:-1] = inp
            seen[:-1, -1] = 1
            gates = self._array(f"gates {layer}", t_len, 4 * h_dim, n)
            # a cell is the sum of what it takes in and what it keeps
            shares, tcs = self._array(f"shares {layer}", t_len, 2 * h_dim, n), self._array(f"cell outputs {layer}", t_len, h_dim, n)
            for t in range(t_len):
                start = 0 if t else h_dim   # there is no state before the first step
                z = np.tanh(np.matmul(w[:, start:], seen[t, start:], out=sums), out=gates[t])
                z[:3 * h_dim] += 1
                z[:3 * h_dim] *= 0.5
                i, f, o, g = z.reshape(4, h_dim, n)
                taken, kept = shares[t].reshape(2, h_dim, n)
                np.multiply(i, g, out=taken)
                if t:
                    np.multiply(f, cell, out=kept)
                else:
                    kept[:] = 0
                np.add(taken, kept, out=cell)
                np.tanh(cell, out=tcs[t])
                np.multiply(o, tcs[t], out=seen[t + 1, :h_dim])
            cache.append((seen, gates, shares, tcs))
            inp = seen[1:, :h_dim]
        last = inp[-1]
        return self.head[0] @ last + self.head[1], (cache, last)

    def loss_and_grads(self, x: np.ndarray, y: np.ndarray, dropout: float, rng: np.random.Generator):
        """Mean squared error and its gradients, summed over parts of the sequences."""
        n, t_len, _ = x.shape
        joined = self._joined()
        loss, totals, g_head, g_bias = 0.0, [np.zeros_like(w) for w in joined], np.zeros_like(self.head[0]), 0.0
        for at in range(0, n, SEQUENCES_AT_ONCE):
            part = slice(at, at + SEQUENCES_AT_ONCE)
            masks = None
            if dropout > 0 and self.layers > 1:
                masks = [self._mask(layer, len(x[part]), t_len, dropout, rng) for layer in range(1, self.layers)]
            squares, head, bias = self._add_part(x[part], y[part], n, masks, joined, totals)
            loss += squares / n
            g_head += head
            g_bias += bias
        grads, back = [], np.argsort(_sigmoids_first(self.hidden))
        for total in totals:
            total = total[back].T
            grads += [total[self.hidden:-1], total[:self.hidden], total[-1]]
        return loss, grads, (g_head, g_bias)

    def _mask(self, layer: int, n: int, t_len: int, dropout: float, rng: np.random.Generator) -> np.ndarray:
        """Factors (step, unit, sequence) that drop a share of a layer's inputs and raise the others to make up for it."""
        drawn = rng.random(out=self._array("drawn", n, t_len * self.hidden, dtype=float))
        mask = self._array(f"mask {layer}", t_len * self.hidden, n)
        mask[:] = np.ascontiguousarray((drawn >= dropout).T)   # single bytes are faster to turn round
        mask *= 1 / (1 - dropout)
        return mask.reshape(t_len, self.hidden, n)

    def _add_part(self, x: np.ndarray, y: np.ndarray, n_all: int, masks, joined: list[np.ndarray], totals: list[np.ndarray]):
        """Add the gradients of some sequences to ``totals``; returns their squared errors and the head's gradients."""
        n, t_len, _ = x.shape
        h_dim, dt = self.hidden, self.weights[0].dtype
        pred, (cache, last) = self.forward(x, masks, joined)
        err = pred - y
        dpred = ((2.0 / n_all) * err).astype(dt)
        dz, work, dc = self._array("gate slopes", 4 * h_dim, n), self._array("work", h_dim, n), self._array("cell slopes", h_dim, n)
        di_df, do, dg = dz[:2 * h_dim].reshape(2, h_dim, n), dz[2 * h_dim:3 * h_dim], dz[3 * h_dim:]
        d_out = None
        for layer in reversed(range(self.layers)):
            seen, gates, shares, tcs = cache[layer]
            # slopes of a step's earlier state and, above the first layer, of its input
            w = np.ascontiguousarray(joined[layer][:, :-1 if layer else h_dim].T)
            slopes = self._array(f"slopes {layer}", len(w), n)
            d_inp = self._array(f"input slopes {layer}", t_len, len(w) - h_dim, n)
            grad = self._array(f"gradient {layer}", *totals[layer].shape)
            dh = np.outer(self.head[0], dpred) if d_out is None else d_out[-1]
            dc[:] = 0
            for t in reversed(range(t_len)):
                i, f, o, g = gates[t].reshape(4, h_dim, n)
                out = seen[t + 1, :h_dim]
                np.multiply(out, tcs[t], out=work)
                np.subtract(o, work, out=work)
                work *= dh
                dc += work
                # each gate's share of the output times its slope, s(1 - s) or 1 - g²
                np.subtract(1, gates[t, :3 * h_dim], out=dz[:3 * h_dim])
                dz[:2 * h_dim] *= shares[t]
                di_df *= dc
                do *= out
                do *= dh
                np.multiply(shares[t, :h_dim], g, out=dg)
                np.subtract(i, dg, out=dg)
                dg *= dc
                start = 0 if t else h_dim
                totals[layer][:, start:] += np.matmul(dz, seen[t, start:].T, out=grad[:, start:])
                if t or layer:
                    np.matmul(w[start:], dz, out=slopes[start:])
                if layer:
                    np.multiply(slopes[h_dim:], 1 if masks is None else masks[layer - 1][t], out=d_inp[t])
                if t:
                    dc *= f
                    dh = slopes[:h_dim]
                    if d_out is not None:
                        dh += d_out[t - 1]
            d_out = d_inp
        return float(err @ err), last @ dpred, float(dpred.sum())

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.forward(x)[0]

    def to_json(self) -> str:
        return json.dumps({"hidden": self.hidden, "weights": [w.tolist() for w in self.weights],
                           "head": [self.head[0].tolist(), self.head[1]]})

    @staticmethod
    def from_json(text: str) -> "LSTMRegressor":
        d = json.loads(text)
        return LSTMRegressor([np.asarray(w, np.float32) for w in d["weights"]],
                             (np.asarray(d["head"][0], np.float32), float(d["head"][1])), d["hidden"])


def _sigmoids_first(hidden: int) -> np.ndarray:
    """Places of the input, forget, output and cell gate's units in weights that hold the cell gate third."""
    return np.arange(4 * hidden).reshape(4, hidden)[[0, 1, 3, 2]].ravel()


# Sequence-model settings: units, layers, dropout, epochs, learning rate, patience, seed.
LSTM_DEFAULTS = dict(hidden=64, layers=2, dropout=0.2, epochs=150, lr=1e-3, patience=20, seed=42)


def fit_lstm(x: np.ndarray, y: np.ndarray, hidden=64, layers=2, dropout=0.2, epochs=150, lr=1e-3, patience=20,
             seed=42) -> tuple[LSTMRegressor, list[float]]:
    """Full-batch Adam training on standardised sequences x (N, T, D) and targets y (N,)."""
    rng = np.random.default_rng(seed)
    x, y = x.astype(np.float32), y.astype(np.float32)
    net = LSTMRegressor.init(x.shape[2], hidden, layers, rng)
    params = net.weights + [net.head[0]]
    m = [np.zeros_like(p) for p in params] + [0.0]
    v = [np.zeros_like(p) for p in params] + [0.0]
    b1, b2, eps = 0.9, 0.999, 1e-8
    head_b = net.head[1]
    best, wait, history = np.inf, 0, []
    for epoch in range(1, epochs + 1):
        loss, grads, (g_hw, g_hb) = net.loss_and_grads(x, y, dropout, rng)
        history.append(loss)
        all_g = grads + [g_hw, g_hb]
        for k, g in enumerate(all_g):
            m[k] = b1 * m[k] + (1 - b1) * g
            v[k] = b2 * v[k] + (1 - b2) * g * g
            step = lr * (m[k] / (1 - b1 ** epoch)) / (np.sqrt(v[k] / (1 - b2 ** epoch)) + eps)
            if k < len(params):
                params[k] -= step.astype(np.float32)
            else:
                head_b -= float(step)
        net.weights = params[:-1]
        net.head = (params[-1], head_b)
        if loss < best - 1e-5:
            best, wait = loss, 0
        else:
            wait += 1
            if wait >= patience:
                break
    return net, history
