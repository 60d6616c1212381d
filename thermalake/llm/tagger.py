"""A character tagger in numpy: a bidirectional LSTM whose scores feed a chain of label transitions (CRF)."""

from __future__ import annotations

import numpy as np

SIGNS = 129  # ASCII, and one sign for everything else

Weights = dict[str, np.ndarray]


def new_weights(n_labels: int, embed: int = 8, hidden: int = 16, seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    w = {"signs": draw(SIGNS, embed) * 4, "out": draw(2 * hidden, n_labels), "out_0": np.zeros(n_labels, np.float32), "moves": np.zeros((n_labels, n_labels), np.float32)}
    for d in ("right", "left"):
        start = np.zeros(4 * hidden, np.float32)
        start[hidden : 2 * hidden] = 1  # remember at first
        w |= {f"{d}_x": draw(embed, 4 * hidden), f"{d}_h": draw(hidden, 4 * hidden), f"{d}_0": start}
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(w: Weights, d: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (step, text, unit) of one direction, and what the backward pass needs."""
    size = w[f"{d}_h"].shape[0]
    given = x @ w[f"{d}_x"] + w[f"{d}_0"]
    h = c = np.zeros((x.shape[1], size), np.float32)
    states, trace = np.empty((len(x), x.shape[1], size), np.float32), []
    for t in range(len(x)):
        gates = given[t] + h @ w[f"{d}_h"]
        take, keep, show = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        new = np.tanh(gates[:, 3 * size :])
        before, c = c, keep * c + take * new
        bent = np.tanh(c)
        trace.append((h, before, take, keep, show, new, bent))
        h = states[t] = show * bent
    return states, trace


def _read_back(w: Weights, d: str, x: np.ndarray, trace: list, push: np.ndarray, grad: Weights) -> np.ndarray:
    """Add one direction's gradients to ``grad``; returns the gradient of its input."""
    weight, given = w[f"{d}_h"], np.empty((len(x), x.shape[1], 4 * w[f"{d}_h"].shape[0]), np.float32)
    dh = dc = np.zeros_like(push[0])
    grad[f"{d}_h"] = np.zeros_like(weight)
    for t in range(len(x) - 1, -1, -1):
        h, before, take, keep, show, new, bent = trace[t]
        dh = dh + push[t]
        dc = dc + dh * show * (1 - bent**2)
        given[t] = np.hstack([dc * new * take * (1 - take), dc * before * keep * (1 - keep), dh * bent * show * (1 - show), dc * take * (1 - new**2)])
        grad[f"{d}_h"] += h.T @ given[t]
        dh, dc = given[t] @ weight.T, dc * keep
    grad[f"{d}_x"] = np.einsum("tnk,tng->kg", x, given)
    grad[f"{d}_0"] = given.sum(axis=(0, 1))
    return given @ w[f"{d}_x"].T


def _scores(w: Weights, texts: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Label scores (step, text, label) of equally long texts given as sign numbers."""
    x = w["signs"][texts.T]
    right, trace_r = _read(w, "right", x)
    left, trace_l = _read(w, "left", x[::-1])
    both = np.concatenate([right, left[::-1]], axis=2)
    return both @ w["out"] + w["out_0"], (x, both, trace_r, trace_l)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_gradient(w: Weights, texts: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the label sequences, and its gradient."""
    scores, (x, both, trace_r, trace_l) = _scores(w, texts)
    steps, n, k = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["moves"], 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(w["moves"] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    truth, at = labels.T, np.arange(n)
    gold = sum(scores[t, at, truth[t]] for t in range(steps)) + w["moves"][truth[:-1], truth[1:]].sum(axis=0)
    push = np.exp(ahead + behind - total[:, None])
    moved = np.exp(ahead[:-1, :, :, None] + w["moves"] + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(moved, (truth[:-1].ravel(), truth[1:].ravel()), 1)
    push[np.arange(steps)[:, None], at, truth] -= 1
    push /= n
    grad = {"moves": moved / n, "out": np.einsum("tnh,tnk->hk", both, push), "out_0": push.sum(axis=(0, 1))}
    below = push @ w["out"].T
    size = below.shape[2] // 2
    dx = _read_back(w, "right", x, trace_r, below[:, :, :size], grad) + _read_back(w, "left", x[::-1], trace_l, below[::-1, :, size:], grad)[::-1]
    grad["signs"] = np.zeros_like(w["signs"])
    np.add.at(grad["signs"], texts.T, dx)
    return float((total - gold).mean()), grad


def train(texts: np.ndarray, labels: np.ndarray, n_labels: int, steps: int = 250, batch: int = 128, rate: float = 0.02, seed: int = 5) -> Weights:
    """Fit a tagger on equally long labelled texts by Adam; the rate falls to 0."""
    w, rng = new_weights(n_labels, seed=seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(texts) else 1):
        chosen = rng.integers(0, len(texts), batch)
        _, grad = loss_and_gradient(w, texts[chosen], labels[chosen])
        norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
        for k, g in grad.items():
            g = g * min(1.0, 5.0 / max(norm, 1e-9))
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g**2 - square[k])
            w[k] = (w[k] - rate * (1 - (step - 1) / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w


def decode(w: Weights, texts: np.ndarray) -> np.ndarray:
    """The most likely label sequence of each text."""
    scores, _ = _scores(w, texts)
    best, back = scores[0], np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        options = best[:, :, None] + w["moves"]
        back[t] = options.argmax(axis=1)
        best = options.max(axis=1) + scores[t]
    found = np.empty(texts.shape, np.int8)
    found[:, -1] = best.argmax(axis=1)
    for t in range(len(scores) - 1, 0, -1):
        found[:, t - 1] = back[t][np.arange(len(texts)), found[:, t]]
    return found
