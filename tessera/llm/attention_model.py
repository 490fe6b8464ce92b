"""A small causal self-attention model over subword codes, in numpy.

Text is scored in windows that overlap: each holds the last tokens of the one before
as context and scores its own tokens once. A token attends to itself and to what comes
before it in the window; what it finds there, the token itself and the one before it
make a hidden vector, which gives the next code in two steps, its class and its
place in the class. Scores are therefore sums over 2 * 64 weights instead of 4096.

Weights of a choice come from ``positive``, a piecewise linear form of the exponential
function. They are divided by their sum, so each step gives exact probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from . import spans

#: Classes, codes in a class, and codes in all.
CLASSES = PLACES = 64
CODES = CLASSES * PLACES
#: Fills up the last window of a text; it is never scored.
NOTHING = CODES
WIDTH = 32
#: Tokens that a window scores, and tokens that it holds.
STEP, WINDOW = 32, 48
#: A float's bits, read as a whole number, are its logarithm in these units and from this zero.
UNIT, ZERO = np.float32(2**23 / np.log(2)), np.float32(127 * 2**23 - 366_000)
BATCH = 64
#: Windows scored at once.
SCORED = 256
NONE, TINY = np.float32(0), np.float32(1e-30)


#: Least weight of a code, and largest of anything, as bits: about exp(-20) and exp(20).
LEAST, MOST = ZERO - 20 * UNIT, ZERO + 20 * UNIT
#: How strongly training pulls the sum of a choice's weights to 1, so that none leaves that range.
PULL = np.float32(0.02)


def positive(bits: np.ndarray, least: np.float32 = LEAST) -> np.ndarray:
    """About exp(x), for ``bits`` = x * UNIT + ZERO, which are overwritten."""
    np.clip(bits, least, MOST, out=bits)
    return bits.astype(np.int32).view(np.float32)


def windows(codes: np.ndarray, edges: np.ndarray, end: int) -> np.ndarray:
    """Windows of consecutive texts, each with the code that follows. Before a text
    stand end codes; every code is the one to predict in exactly one window."""
    lengths = np.diff(edges)
    steps = -(-lengths // STEP)
    room = WINDOW + steps * STEP
    begin = spans.prefix(room)
    stream = np.full(begin[-1], end, dtype=np.int32)
    stream[spans.ragged(begin[:-1] + WINDOW + lengths, room - WINDOW - lengths)] = NOTHING
    stream[spans.ragged(begin[:-1] + WINDOW, lengths)] = codes
    first = np.repeat(begin[:-1], steps) + STEP * spans.ragged(np.zeros(len(steps), dtype=np.int64), steps) + STEP - 1
    return stream[first[:, None] + np.arange(WINDOW + 1)]


_QUERY, _KEY = np.arange(STEP)[:, None] + WINDOW - STEP, np.arange(WINDOW)[None]
_CAUSAL = _KEY <= _QUERY
_BACK = np.where(_CAUSAL, _QUERY - _KEY, 0)


def start(counts: np.ndarray, seed: int = 17) -> dict[str, np.ndarray]:
    """Weights before training: every context gives the codes by their counts."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape, scale: (scale * draw.standard_normal(shape)).astype(np.float32)
    square = lambda: normal(WIDTH, WIDTH, scale=WIDTH**-0.5)
    share = counts.reshape(CLASSES, PLACES) + 1.0
    return {
        "embedding": normal(CODES + 1, WIDTH, scale=0.3),
        "query": square(), "key": square(), "value": square(),
        "distance": -0.02 * np.arange(WINDOW, dtype=np.float32),
        "own": square(), "found": square(), "before": square(), "hidden": np.zeros(WIDTH, np.float32),
        "class": normal(WIDTH, CLASSES, scale=0.02), "class_bias": np.log(share.sum(axis=1) / share.sum()).astype(np.float32),
        "place": normal(CLASSES, WIDTH, PLACES, scale=0.02), "place_bias": np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def _class_order(target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a code, ordered by class, and where each class begins."""
    of = np.minimum(target // PLACES, CLASSES).astype(np.int8)
    edges = spans.prefix(np.bincount(of, minlength=CLASSES)[:CLASSES])
    return np.argsort(of, kind="stable")[: edges[-1]], edges


def _by_class(target: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each class that occurs."""
    order, edges = _class_order(target)
    for k in range(CLASSES):
        if edges[k] < edges[k + 1]:
            yield k, order[edges[k] : edges[k + 1]]


class Scorer:
    """Scores codes with trained weights. All that depends on one code alone is
    worked out beforehand, as a table with a row per code."""

    def __init__(self, w: dict[str, np.ndarray]) -> None:
        e = w["embedding"]
        self.query, self.key = e @ w["query"] * (UNIT * WIDTH**-0.5), e @ w["key"]
        self.value, self.own, self.before = e @ w["value"] @ w["found"], e @ w["own"] + w["hidden"], e @ w["before"]
        self.distance = np.where(_CAUSAL, w["distance"][_BACK] * UNIT + ZERO, np.float32(-1e12)).astype(np.float32)
        self.to_class, self.class_bias = w["class"] * UNIT, w["class_bias"] * UNIT + ZERO
        self.to_place, self.place_bias = w["place"] * UNIT, w["place_bias"] * UNIT + ZERO

    def score(self, some: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each code that the windows score;
        0 for those that fill up a text's last window."""
        inside, own = some[:, :WINDOW], some[:, WINDOW - STEP : WINDOW].ravel()
        found = np.matmul(self.query.take(own, axis=0).reshape(len(some), STEP, WIDTH), self.key.take(inside, axis=0).transpose(0, 2, 1))
        found += self.distance
        found = positive(found, NONE)
        total = found @ np.ones(WINDOW, np.float32) + TINY
        hidden = np.matmul(found, self.value.take(inside, axis=0))
        hidden /= total[:, :, None]
        hidden = hidden.reshape(-1, WIDTH)
        hidden += self.own.take(own, axis=0)
        hidden += self.before.take(some[:, WINDOW - STEP - 1 : WINDOW - 1].ravel(), axis=0)
        np.maximum(hidden, 0, out=hidden)
        target = some[:, WINDOW - STEP + 1 :].ravel()
        ones = np.ones(PLACES, np.float32)
        of_class = hidden @ self.to_class
        of_class += self.class_bias
        of_class = positive(of_class)
        share = of_class[np.arange(len(target)), np.minimum(target // PLACES, CLASSES - 1)] / (of_class @ ones)
        place = target % PLACES
        for k, rows in _by_class(target):
            of_place = hidden.take(rows, axis=0) @ self.to_place[k]
            of_place += self.place_bias[k]
            of_place = positive(of_place)
            share[rows] *= of_place[np.arange(len(rows)), place[rows]] / (of_place @ ones)
        return np.where(target == NOTHING, 0.0, np.log(share))  # a share is above exp(-87), the least of its kind

    def text_scores(self, codes: np.ndarray, edges: np.ndarray, end: int) -> np.ndarray:
        """Natural logarithm of the probability of each text's codes together."""
        scores = np.zeros(len(edges) - 1)
        for at, count in spans.row_ranges(edges, SCORED * STEP):
            if count == 1:  # a long text goes through in parts
                logs = [self.score(part) for part in _parts(windows(codes[edges[at] : edges[at + 1]], edges[at : at + 2] - edges[at], end), SCORED)]
                scores[at] = sum(part.sum() for part in logs)
            else:
                own = edges[at : at + count + 1]
                logs = self.score(windows(codes[own[0] : own[-1]], own - own[0], end)).reshape(-1, STEP).sum(axis=1)
                sums = spans.prefix(-(-np.diff(own) // STEP))
                scores[at : at + count] = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[sums])
        return scores


def _parts(some: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for at in range(0, len(some), size):
        yield some[at : at + size]


def _per_class(rows: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each row times the weights of its class, for rows ordered by class."""
    found = np.empty((len(rows), weights.shape[2]), np.float32)
    for k in np.flatnonzero(np.diff(edges)):
        np.matmul(rows[edges[k] : edges[k + 1]], weights[k], out=found[edges[k] : edges[k + 1]])
    return found


def _weights(logits: np.ndarray, bias: np.ndarray, least: np.float32 = LEAST) -> np.ndarray:
    """``positive`` of the sum of both; the logits are overwritten."""
    logits += bias
    logits *= UNIT
    logits += ZERO
    return positive(logits, least)


def _slope(weights: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of a choice's negative log probability by its logits, in place of the weights."""
    total = weights.sum(axis=1, keepdims=True)
    weights *= (1 + PULL * np.log(total)) / total
    weights[np.arange(len(chosen)), chosen] -= 1
    return weights


def gradients(w: dict[str, np.ndarray], some: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log probability of what the windows score."""
    inside, target = some[:, :WINDOW], some[:, WINDOW - STEP + 1 :].ravel()
    e = w["embedding"].take(inside, axis=0)
    own, before = e[:, WINDOW - STEP :], e[:, WINDOW - STEP - 1 : -1]
    q, k, v = own @ w["query"], e @ w["key"], e @ w["value"]
    found = np.matmul(q, k.transpose(0, 2, 1))
    found *= np.float32(WIDTH**-0.5)
    found = _weights(found, w["distance"][_BACK], NONE)
    found *= _CAUSAL
    found /= found.sum(axis=2, keepdims=True) + TINY
    mixed = found @ v
    flat = lambda x: x.reshape(-1, x.shape[-1])
    hidden = np.maximum(flat(own) @ w["own"] + flat(mixed) @ w["found"] + flat(before) @ w["before"] + w["hidden"], 0)

    weight = ((target != NOTHING) / max((target != NOTHING).sum(), 1)).astype(np.float32)[:, None]
    of_class = _slope(_weights(hidden @ w["class"], w["class_bias"]), np.minimum(target // PLACES, CLASSES - 1))
    of_class *= weight
    g = {"class": hidden.T @ of_class, "class_bias": of_class.sum(axis=0), "place": np.zeros_like(w["place"]), "place_bias": np.zeros_like(w["place_bias"])}
    back = of_class @ w["class"].T
    rows, edges = _class_order(target)
    near, chosen = hidden.take(rows, axis=0), target[rows]
    of_place = _weights(_per_class(near, w["place"], edges), w["place_bias"].take(chosen // PLACES, axis=0))
    of_place = _slope(of_place, chosen % PLACES)
    of_place *= weight[rows]
    classes = np.flatnonzero(np.diff(edges))
    for c in classes:
        np.matmul(near[edges[c] : edges[c + 1]].T, of_place[edges[c] : edges[c + 1]], out=g["place"][c])
    g["place_bias"][classes] = np.add.reduceat(of_place, edges[classes], axis=0) if len(classes) else NONE
    back[rows] += _per_class(of_place, w["place"].transpose(0, 2, 1), edges)

    back *= hidden > 0
    g |= {"own": flat(own).T @ back, "found": flat(mixed).T @ back, "before": flat(before).T @ back, "hidden": back.sum(axis=0)}
    of_e = np.zeros_like(e)
    of_e[:, WINDOW - STEP :] += (back @ w["own"].T).reshape(own.shape)
    of_e[:, WINDOW - STEP - 1 : -1] += (back @ w["before"].T).reshape(own.shape)
    of_mixed = (back @ w["found"].T).reshape(mixed.shape)
    of_v = found.transpose(0, 2, 1) @ of_mixed
    of_found = of_mixed @ v.transpose(0, 2, 1)
    of_found -= (of_found * found).sum(axis=2, keepdims=True)
    of_found *= found
    g["distance"] = np.bincount(_BACK[_CAUSAL], weights=of_found.sum(axis=0)[_CAUSAL], minlength=WINDOW).astype(np.float32)
    of_found *= np.float32(WIDTH**-0.5)
    of_q, of_k = of_found @ k, of_found.transpose(0, 2, 1) @ q
    g |= {"query": flat(own).T @ flat(of_q), "key": flat(e).T @ flat(of_k), "value": flat(e).T @ flat(of_v)}
    of_e[:, WINDOW - STEP :] += of_q @ w["query"].T
    of_e += of_k @ w["key"].T + of_v @ w["value"].T
    order = np.argsort(inside.ravel().astype(np.int16), kind="stable")
    code = inside.ravel()[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    g["embedding"] = np.zeros_like(w["embedding"])
    g["embedding"][code[first]] = np.add.reduceat(flat(of_e).take(order, axis=0), first, axis=0)
    return g


def train(w: dict[str, np.ndarray], some: np.ndarray, rate: float) -> dict[str, np.ndarray]:
    """The weights after one pass over the windows, in their order (Adam)."""
    w = {name: value.copy() for name, value in w.items()}
    mean, square, move, size = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(4))
    for step, part in enumerate(_parts(some, BATCH), 1):
        pace = np.float32(rate * min(1, step / 20))
        for name, g in gradients(w, part).items():
            _adam(w[name], g, mean[name], square[name], move[name], size[name], pace, step)
    return w


def _adam(w: np.ndarray, g: np.ndarray, mean: np.ndarray, square: np.ndarray, move: np.ndarray, size: np.ndarray, pace: np.float32, step: int) -> None:
    """One step of Adam on weights and running means; ``move`` and ``size`` are room to work in."""
    np.subtract(g, mean, out=move)
    move *= 0.1
    mean += move
    np.multiply(g, g, out=size)
    size -= square
    size *= 0.01
    square += size
    np.divide(mean, 1 - 0.9**step, out=move)
    move *= pace
    np.divide(square, 1 - 0.99**step, out=size)
    np.sqrt(size, out=size)
    size += np.float32(1e-8)
    move /= size
    w -= move
