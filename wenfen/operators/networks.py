"""NumPy forward and backward passes of the two text classifiers.

These run inside Arrow batch functions on executors, over whole batches of
documents at once. Inputs are embedded sequences `x` of shape
(batch, positions, dim) with zeros past each document's `length`.

TextCNN (Kim 2014): for each width w and filter f, feature =
max(0, bias[f] + max over p in 0..max(L, w) - w of <W[f], x[p:p+w]>),
features ordered by width then filter, then one dense layer.

LSTM (Hochreiter and Schmidhuber 1997, with a forget gate): z = x Wx + h Wh + b
split into i, f, g, o; c = s(f) c + s(i) tanh(g); h = s(o) tanh(c); run for L
steps from zero state; the last h feeds one dense layer.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import as_strided

WIDTHS = (2, 3, 4)


def softmax(s):
    s = s - s.max(axis=1, keepdims=True)
    e = np.exp(s)
    return e / e.sum(axis=1, keepdims=True)


# ----------------------------------------------------------------- TextCNN


def textcnn_conv(x, lengths, conv_w):
    """Max over valid positions of the raw convolution; returns (values, argmax positions)."""
    b, t, _ = x.shape
    f, w, _ = conv_w.shape
    if t < w:
        x = np.concatenate([x, np.zeros((b, w - t, x.shape[2]), x.dtype)], axis=1)
        t = w
    p = t - w + 1
    # one product for all positions and filter rows; windows then add up shifted shares
    shares = (conv_w.transpose(1, 0, 2).reshape(w * f, -1) @ x.reshape(b * t, -1).T).reshape(w, f, b, t)
    s = shares[0, :, :, :p].copy()
    for o in range(1, w):
        s += shares[o, :, :, o : o + p]
    last = np.maximum(lengths, w) - w  # last valid start position per document
    s[:, np.arange(p)[None, :] > last[:, None]] = -np.inf
    arg = s.argmax(axis=2)
    return np.take_along_axis(s, arg[:, :, None], axis=2)[:, :, 0].T, arg.T, x


def textcnn_features(x, lengths, params, widths=WIDTHS):
    feats = []
    for w in widths:
        m, _, _ = textcnn_conv(x, lengths, params[f"conv{w}.weight"])
        feats.append(np.maximum(0.0, m + params[f"conv{w}.bias"][None, :]))
    return np.concatenate(feats, axis=1)


def dense(features, params):
    return features @ params["dense.weight"] + params["dense.bias"][None, :]


def textcnn_logits(x, lengths, params, widths=WIDTHS):
    return dense(textcnn_features(x, lengths, params, widths), params)


def textcnn_logits_without(x, lengths, params, classes, widths=WIDTHS):
    """Logit of each row's given class, and the same logit with each single position replaced by zeros.

    Only windows that touch a position change with it: their scores are lowered
    by the position's share, and the maximum over all other windows comes from
    running maxima from both ends. Returns (n,) and (n, positions).
    """
    n, t, _ = x.shape
    features = textcnn_features(x, lengths, params, widths)
    weight = params["dense.weight"][:, classes].T
    logit = dense(features, params)[np.arange(n), classes]
    change = np.zeros((n, t))
    col = 0
    for w in widths:
        conv = params[f"conv{w}.weight"]
        f = len(conv)
        padded = np.concatenate([x, np.zeros((n, max(0, w - t), x.shape[2]))], axis=1)
        starts = padded.shape[1] - w + 1
        shares = np.stack([padded[:, o : o + starts] @ conv[:, o].T for o in range(w)])  # (offset, n, start, filter)
        scores = np.zeros((n, starts, f))
        for share in shares:
            scores += share
        last = np.maximum(lengths, w) - w
        scores[np.arange(starts)[None, :] > last[:, None]] = -np.inf
        edge = np.full((n, 1, f), -np.inf)
        upto = np.concatenate([edge, np.maximum.accumulate(scores, axis=1)], axis=1)
        since = np.concatenate([np.maximum.accumulate(scores[:, ::-1], axis=1)[:, ::-1], edge], axis=1)
        own = features[:, col : col + f]
        for p in range(t):
            best = np.maximum(upto[:, min(max(0, p - w + 1), starts)], since[:, min(p + 1, starts)])
            for o in range(w):
                if 0 <= p - o < starts:
                    best = np.maximum(best, scores[:, p - o] - shares[o, :, p - o])
            lowered = np.maximum(0.0, best + params[f"conv{w}.bias"][None, :])
            change[:, p] += ((lowered - own) * weight[:, col : col + f]).sum(axis=1)
        col += f
    return logit, logit[:, None] + change


def textcnn_grad(x, lengths, y, params, widths=WIDTHS, need_dx=False):
    """Mean softmax cross-entropy and its gradients (and d loss / d x when asked)."""
    n = x.shape[0]
    cache, feats = [], []
    for w in widths:
        m, arg, xp = textcnn_conv(x, lengths, params[f"conv{w}.weight"])
        pre = m + params[f"conv{w}.bias"][None, :]
        cache.append((w, pre, arg, xp))
        feats.append(np.maximum(0.0, pre))
    h = np.concatenate(feats, axis=1)
    logits = h @ params["dense.weight"] + params["dense.bias"][None, :]
    p = softmax(logits)
    loss = float(np.mean(np.log(p[np.arange(n), y].astype(float) + 1e-300) * -1.0))
    d = p.copy()
    d[np.arange(n), y] -= 1.0
    d /= n
    grads = {"dense.weight": h.T @ d, "dense.bias": d.sum(axis=0)}
    dh = d @ params["dense.weight"].T
    dx = np.zeros_like(x) if need_dx else None
    col = 0
    for w, pre, arg, xp in cache:
        cw = params[f"conv{w}.weight"]
        f = cw.shape[0]
        dpre = dh[:, col : col + f] * (pre > 0)
        col += f
        grads[f"conv{w}.bias"] = dpre.sum(axis=0)
        # a window's rows lie side by side, so each filter takes its best windows at once
        flat = np.ascontiguousarray(xp).reshape(-1)
        size, step = w * xp.shape[2], xp.shape[2]
        windows = as_strided(flat, (n * xp.shape[1] - w + 1, size), (step * flat.itemsize, flat.itemsize))
        best = windows[arg.T + np.arange(n) * xp.shape[1]]  # (f, n, w * dim)
        gw = np.matmul(dpre.T[:, None, :], best).reshape(cw.shape)
        if need_dx:
            for o in range(w):
                pos = arg + o
                keep = pos < x.shape[1]
                contrib = dpre[:, :, None] * cw[None, :, o, :]
                bi = np.broadcast_to(np.arange(n)[:, None], pos.shape)
                np.add.at(dx, (bi[keep], pos[keep]), contrib[keep])
        grads[f"conv{w}.weight"] = gw
    return loss, grads, dx


# -------------------------------------------------------------------- LSTM


def lstm_forward(x, lengths, params, keep_cache=False):
    """Last hidden states, and what `lstm_grad` needs of each step.

    States are kept as (step, unit, document), so that each gate lies in one piece.
    """
    wx, wh, b = params["lstm.wx"], params["lstm.wh"], params["lstm.bias"]
    n, t, _ = x.shape
    hidden = wh.shape[0]
    steps = min(int(lengths.max()), t) if n else 0
    inputs = np.ascontiguousarray(x[:, :steps].transpose(1, 2, 0))
    gates = np.matmul(np.ascontiguousarray(wx.T), inputs) + b[:, None]
    # sigmoid(v) = (1 + tanh(v / 2)) / 2, so one tanh serves all four gates
    half = np.full((4 * hidden, 1), 0.5, gates.dtype)
    half[2 * hidden : 3 * hidden] = 1.0
    shift, recur = 1.0 - half, np.ascontiguousarray(wh.T)
    hs, cs = (np.zeros((steps + 1, hidden, n), gates.dtype) for _ in range(2))
    tcs = np.empty((steps, hidden, n), gates.dtype)
    shortest = int(lengths.min()) if n else 0
    for s in range(steps):
        g, h, c, tc = gates[s], hs[s + 1], cs[s + 1], tcs[s]
        g += recur @ hs[s]
        g *= half
        np.tanh(g, out=g)
        g *= half
        g += shift
        np.multiply(g[hidden : 2 * hidden], cs[s], out=c)
        c += g[:hidden] * g[2 * hidden : 3 * hidden]
        np.tanh(c, out=tc)
        np.multiply(g[3 * hidden :], tc, out=h)
        if s >= shortest:
            ended = s >= lengths
            h[:, ended], c[:, ended] = hs[s][:, ended], cs[s][:, ended]
    return hs[steps].T, (inputs, gates.reshape(steps, 4, hidden, n), hs, cs, tcs) if keep_cache else None


def lstm_logits(x, lengths, params):
    h, _ = lstm_forward(x, lengths, params)
    return dense(h, params)


def lstm_grad(x, lengths, y, params, need_dx=False):
    n = x.shape[0]
    h, (inputs, gates, hs, cs, tcs) = lstm_forward(x, lengths, params, keep_cache=True)
    logits = dense(h, params)
    p = softmax(logits)
    loss = float(np.mean(-np.log(p[np.arange(n), y].astype(float) + 1e-300)))
    d = p.copy()
    d[np.arange(n), y] -= 1.0
    d /= n
    grads = {"dense.weight": h.T @ d, "dense.bias": d.sum(axis=0)}
    wx, wh = params["lstm.wx"], params["lstm.wh"]
    steps, hidden = len(gates), wh.shape[0]
    active = np.arange(steps)[:, None] < lengths
    si, sf, tg, so = gates.transpose(1, 0, 2, 3)
    # what a step's cell and output gradients are multiplied by, for all steps at once
    dz = np.stack([tg * si * (1 - si), cs[:-1] * sf * (1 - sf), si * (1 - tg * tg), tcs * so * (1 - so)], axis=1)
    dz *= active[:, None, None, :]
    through = so * (1 - tcs * tcs)
    dh = np.ascontiguousarray((d @ params["dense.weight"].T).T)
    dc = np.zeros_like(dh)
    for s in range(steps - 1, -1, -1):
        dct = dc + dh * through[s]
        dz[s, :3] *= dct
        dz[s, 3] *= dh
        before, dct = wh @ dz[s].reshape(-1, n), dct * sf[s]
        if not active[s].all():  # rows that had ended pass their gradient through unchanged
            ended = ~active[s]
            before[:, ended], dct[:, ended] = dh[:, ended], dc[:, ended]
        dh, dc = before, dct
    dz = dz.reshape(steps, 4 * hidden, n)
    # one product over all steps and documents instead of one for each step
    back = dz.transpose(0, 2, 1).reshape(-1, 4 * hidden)
    grads["lstm.wx"] = inputs.transpose(1, 0, 2).reshape(-1, len(back)) @ back
    grads["lstm.wh"] = hs[:-1].transpose(1, 0, 2).reshape(-1, len(back)) @ back
    grads["lstm.bias"] = back.sum(axis=0)
    dx = None
    if need_dx:
        dx = np.zeros_like(x)
        dx[:, :steps] = np.matmul(wx, dz).transpose(2, 0, 1)
    return loss, grads, dx


# ------------------------------------------------------------------ shared


def init_textcnn(dim: int, filters: int, classes: int, seed: int, widths=WIDTHS) -> dict:
    rng = np.random.default_rng(seed)
    p = {}
    for w in widths:
        p[f"conv{w}.weight"] = rng.normal(0, np.sqrt(2.0 / (w * dim)), (filters, w, dim))
        p[f"conv{w}.bias"] = np.zeros(filters)
    p["dense.weight"] = rng.normal(0, np.sqrt(1.0 / (filters * len(widths))), (filters * len(widths), classes))
    p["dense.bias"] = np.zeros(classes)
    return p


def init_lstm(dim: int, hidden: int, classes: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    bias = np.zeros(4 * hidden)
    bias[hidden : 2 * hidden] = 1.0  # forget-gate bias of one
    return {
        "lstm.wx": rng.normal(0, np.sqrt(1.0 / dim), (dim, 4 * hidden)),
        "lstm.wh": rng.normal(0, np.sqrt(1.0 / hidden), (hidden, 4 * hidden)),
        "lstm.bias": bias,
        "dense.weight": rng.normal(0, np.sqrt(1.0 / hidden), (hidden, classes)),
        "dense.bias": np.zeros(classes),
    }
