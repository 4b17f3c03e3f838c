"""A word-level gated recurrent language model with a class-factored softmax.

The output first picks a class, then a word within it. Frequent words share
small classes with a softmax of their own. All other words fall into classes by
their last byte, within which the caller weighs them by corpus counts, so the
model gives any word a probability.
"""

from __future__ import annotations

import heapq

import numpy as np

from stayscope.llm import gru

#: Frequent words: classes, and words in each. The first word is the end of a text.
GROUPS, MEMBERS = 16, 16
FREQUENT = GROUPS * MEMBERS
#: Classes of all other words: 26 by last letter, then digit, full stop, comma, other ASCII, non-ASCII.
ENDINGS = np.array([30 if c >= 128 else c - 97 if 97 <= c <= 122 else 26 if 48 <= c <= 57 else
                    27 if c == 46 else 28 if c == 44 else 29 for c in range(256)], np.int32)
SPELLINGS = 31
HIDDEN, STEPS = 16, 32


def start(frequent: np.ndarray, others: np.ndarray) -> dict[str, np.ndarray]:
    """Seeded weights whose output, before any training, is the corpus frequency.

    ``frequent``: counts of the frequent words; ``others``: of the spelling classes.
    """
    random = np.random.default_rng(7)
    members = (frequent + 0.5).reshape(GROUPS, MEMBERS)
    classes = np.r_[members.sum(1), others + 0.5]

    def normal(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.2).astype(np.float32)

    return {
        "input": normal(FREQUENT + SPELLINGS, 3 * HIDDEN),
        "recurrent": normal(HIDDEN, 3 * HIDDEN),
        "class": normal(HIDDEN, GROUPS + SPELLINGS) * np.float32(0.1),
        "class_bias": np.log(classes / classes.sum()).astype(np.float32),
        "member": normal(GROUPS, HIDDEN, MEMBERS) * np.float32(0.1),
        "member_bias": np.log(members / members.sum(1, keepdims=True)).astype(np.float32),
    }


def in_lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols side by side as (steps, lanes), -1 beyond a lane's end, and each one's text number.

    Texts stay whole: each goes to the shortest lane, the longest text first.
    There are as many lanes as keep the table near the size of the texts.
    """
    lengths = np.array([len(t) for t in texts])
    count = int(np.clip(lengths.sum() // lengths.max(), 1, most))
    lanes: list[list[int]] = [[] for _ in range(count)]
    heap = [(0, lane) for lane in range(count)]
    for text in np.argsort(-lengths, kind="stable"):
        filled, lane = heapq.heappop(heap)
        lanes[lane].append(int(text))
        heapq.heappush(heap, (filled + int(lengths[text]), lane))
    lanes.sort(key=lambda lane: -sum(lengths[lane]))
    symbols = np.full((count, int(sum(lengths[lanes[0]]))), -1, np.int32)
    owner = np.full(symbols.shape, -1, np.int32)
    for row, lane in enumerate(lanes):
        if lane:
            joined = np.concatenate([texts[t] for t in lane])
            symbols[row, :len(joined)] = joined
            owner[row, :len(joined)] = np.repeat(lane, lengths[lane])
    return symbols.T, owner.T


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def _window(weights: dict, symbols: np.ndarray, inputs: np.ndarray, keep: np.ndarray,
            state: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray, dict | None]:
    """Log probability of each symbol, the last state and, when learning, the mean loss's gradients."""
    trace: list | None = [] if learn else None
    states, state = gru.forward(weights["input"][inputs], state, keep, weights["recurrent"], trace)
    flat, target = states.reshape(-1, HIDDEN), symbols.ravel()
    real = target >= 0
    frequent = (target < FREQUENT) & real
    classes = np.where(frequent, target // MEMBERS, target - FREQUENT + GROUPS)
    classes[~real] = 0
    every = np.arange(len(target))
    scores = _log_softmax(flat @ weights["class"] + weights["class_bias"])
    logs = scores[every, classes]
    if learn:
        share = np.float32(1 / max(1, real.sum()))
        error = np.exp(scores)
        error[every, classes] -= 1
        error *= (real * share)[:, None]
        grads = {"class": flat.T @ error, "class_bias": error.sum(0),
                 "member": np.zeros_like(weights["member"]),
                 "member_bias": np.zeros_like(weights["member_bias"])}
        by_state = error @ weights["class"].T
    chosen = np.flatnonzero(frequent)
    chosen = chosen[np.argsort(classes[chosen], kind="stable")]
    edges = np.searchsorted(classes[chosen], np.arange(GROUPS + 1))
    for group in range(GROUPS):
        rows = chosen[edges[group]:edges[group + 1]]
        if not len(rows):
            continue
        member, own = target[rows] % MEMBERS, np.arange(len(rows))
        scores = _log_softmax(flat[rows] @ weights["member"][group] + weights["member_bias"][group])
        logs[rows] += scores[own, member]
        if learn:
            error = np.exp(scores)
            error[own, member] -= 1
            error *= share
            grads["member"][group] = flat[rows].T @ error
            grads["member_bias"][group] = error.sum(0)
            by_state[rows] += error @ weights["member"][group].T
    logs[~real] = 0
    if not learn:
        return logs, state, None
    by_gates, grads["recurrent"] = gru.backward(by_state.reshape(states.shape), keep,
                                                weights["recurrent"], trace)
    grads["input"] = gru.sums_by(inputs.ravel(), by_gates.reshape(-1, 3 * HIDDEN), len(weights["input"]))
    return logs, state, grads


def run(weights: dict, texts: list[np.ndarray], lanes: int, adam: gru.Adam | None = None) -> np.ndarray:
    """Natural log probability of each text; with ``adam``, learns from each window after reading it.

    The state is carried from window to window, so a text is scored as one
    sequence, however long. Every text starts from a zero state after an end symbol.
    """
    symbols, owner = in_lanes(texts, lanes)
    total = np.zeros(len(texts))
    inputs = np.zeros_like(symbols)
    inputs[1:] = symbols[:-1]
    fresh = np.ones(symbols.shape, bool)
    fresh[1:] = owner[1:] != owner[:-1]
    inputs[fresh] = 0
    np.maximum(inputs, 0, out=inputs)
    filled = (symbols >= 0).sum(0)
    state = np.zeros((symbols.shape[1], HIDDEN), np.float32)
    for at in range(0, len(symbols), STEPS):
        active = int((filled > at).sum())
        window = np.s_[at:at + STEPS, :active]
        logs, state, grads = _window(weights, symbols[window], inputs[window],
                                     (~fresh[window]).astype(np.float32), state[:active],
                                     adam is not None)
        own = owner[window].ravel()
        total += np.bincount(own[own >= 0], logs[own >= 0], len(texts))
        if adam:
            adam.apply(grads)
    return total
