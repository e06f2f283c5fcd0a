"""A small gated recurrent network over words, in numpy.

Every word that the network knows has an embedding, kept as what it adds to the
gates. The output is factored: a softmax over classes, and within each class one
over its words, both learnt from the state. Documents run side by side in lanes.
A lane holds one document after another; the state starts anew with each and is
carried from window to window, so a document's likelihood covers all of it,
however long it is.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
LANES = 1024
WINDOW = 32
# Training takes a step for every window, so its windows are smaller.
TRAINING_LANES = 512
TRAINING_WINDOW = 16
PART = 4000  # longer documents train in parts side by side, each from the state that the part before leaves


class Network:
    """Word probabilities from the words before.

    Words are numbered class by class; ``classes`` has the number of words in
    each. The number after the last word stands for the start of a document.
    """

    def __init__(self, classes: np.ndarray, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.start = hidden, int(classes.sum())
        self.ends = np.cumsum(classes)
        self.class_of = np.repeat(np.arange(len(classes), dtype=np.int16), classes)
        # Embeddings, carried state, class scores and word scores; at first only the biases decide.
        self.shapes = [(self.start + 1, 3 * hidden), (hidden, 3 * hidden), (hidden + 1, len(classes)), (self.start, hidden + 1)]
        scale = (0.3, 1 / np.sqrt(hidden), 0.0, 0.0)
        self.parameters = [(rng.normal(size=s) * k).astype(np.float32) for s, k in zip(self.shapes, scale)]

    def expect(self, counts: np.ndarray) -> Network:
        """Set the biases so that words are as frequent as ``counts`` says."""
        weights = np.bincount(self.class_of, counts, len(self.ends))
        self.parameters[2][-1] = np.log(weights / weights.sum())
        self.parameters[3][:, -1] = np.log(counts / weights[self.class_of])
        return self

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters])

    def load(self, values: np.ndarray) -> Network:
        cuts = np.cumsum([np.prod(s) for s in self.shapes])[:-1]
        self.parameters = [x.reshape(s).astype(np.float32) for x, s in zip(np.split(np.asarray(values), cuts), self.shapes)]
        return self

    def step(self, state: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates that made it."""
        return self.advance(state, self.given(before))

    def given(self, words: np.ndarray) -> np.ndarray:
        """What words add to each of the three gates.

        Each gate has rows of its own, as numpy is slow on some columns of a wider array.
        """
        return self.parameters[0].reshape(-1, self.hidden).take(np.add.outer(np.arange(3), 3 * words.astype(np.int64)), axis=0)

    def advance(self, state: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, ...]:
        """``step`` for words looked up before. Logistic gates are half a tanh of half their input."""
        n, half = self.hidden, np.float32(0.5)
        carried = state @ self.parameters[1].reshape(n, 3, n).swapaxes(0, 1)
        keep, reset = gates = given[:2] + carried[:2]
        gates *= half
        np.tanh(gates, out=gates)
        gates *= half
        gates += half
        new = np.tanh(given[2] + reset * carried[2])
        return new + keep * (state - new), keep, reset, new, carried[2]

    def judge(self, states: np.ndarray, words: np.ndarray, grads: list[np.ndarray] | None = None):
        """Log probability of each word after its state.

        With ``grads``, those of the class and word scores are filled in, and
        the errors of the states come back too.
        """
        _, _, out, rows = self.parameters
        classes = self.class_of[words]
        one = np.ones((len(states), 1), np.float32)
        states = np.concatenate((states, one), axis=1)
        learning = grads is not None
        result, shares = _log_softmax(states @ out, classes, learning)
        if learning:
            grads[2] = states.T @ shares
            errors = shares @ out.T
        # States of a class stand together while its words are judged.
        order = np.argsort(classes, kind="stable")
        states, words, logs = states.take(order, axis=0), words[order], np.zeros_like(result)
        back = np.zeros_like(states) if learning else None
        bounds = [0, *np.cumsum(np.bincount(classes, minlength=len(self.ends))).tolist()]
        ends = [0, *self.ends.tolist()]
        for low, high, first, last in zip(bounds[:-1], bounds[1:], ends[:-1], ends[1:]):
            if low == high or last - first == 1:
                continue
            own = states[low:high]
            logs[low:high], shares = _log_softmax(own @ rows[first:last].T, words[low:high] - first, learning)
            if learning:
                np.matmul(shares.T, own, out=grads[3][first:last])
                np.matmul(shares, rows[first:last], out=back[low:high])
        result[order] += logs
        if not learning:
            return result
        errors[order] += back
        return result, np.ascontiguousarray(errors[:, :-1])

    def learn(self, lanes: Lanes, rate: float) -> None:
        """One pass over all windows; gradients stop at a window's edge, the state does not.

        Each parameter's steps shrink with the gradients it has seen, so rare
        words still learn when frequent ones have settled.
        """
        seen = [np.full_like(p, 1e-8) for p in self.parameters]
        state, n = np.zeros((lanes.width, self.hidden), np.float32), self.hidden
        for place in range(0, len(lanes.live), TRAINING_WINDOW):
            window, steps = lanes.window(place, TRAINING_WINDOW), []
            given = self.given(lanes.before[window])
            for t in range(place, min(place + TRAINING_WINDOW, len(lanes.live))):
                state = lanes.opened(state[: lanes.live[t]], t)
                after = self.advance(state, given[:, lanes.bounds[t] - window.start :][:, : lanes.live[t]])
                steps.append((state, *after))
                state = after[0]
            grads = [None, np.zeros_like(self.parameters[1]), None, np.zeros_like(self.parameters[3])]
            _, errors = self.judge(np.concatenate([s[1] for s in steps]), lanes.now[window], grads)
            later, inputs, end = np.zeros((len(state), n), np.float32), np.empty((len(errors), 3 * n), np.float32), len(errors)
            for t in range(len(steps) - 1, -1, -1):
                old, _, keep, reset, new, carried = steps[t]
                error, back = errors[end - len(old) : end], inputs[end - len(old) : end]
                end -= len(old)
                error[: len(later)] += later
                close = 1 - keep
                d_new = error * close * (1 - new * new)
                np.multiply(error * (old - new) * keep, close, out=back[:, :n])
                np.multiply(d_new * carried * reset, 1 - reset, out=back[:, n : 2 * n])
                np.multiply(d_new, reset, out=back[:, 2 * n :])
                grads[1] += old.T @ back
                later = back @ self.parameters[1].T + error * keep
                back[:, 2 * n :] = d_new
                later[lanes.fresh(place + t)] = 0
            # A window with few live lanes moves the network by as little.
            pace = np.float32(rate * len(errors) / (TRAINING_WINDOW * lanes.width))
            before = lanes.before[window]
            order = np.argsort(before, kind="stable")
            heads = np.flatnonzero(np.diff(before[order], prepend=-1))
            words, grads[0] = before[order[heads]], np.add.reduceat(inputs.take(order, axis=0), heads)
            for p, g, s, part in zip(self.parameters, grads, seen, (words, ..., ..., ...)):
                g /= np.float32(len(errors))
                s[part] += g * g
                p[part] -= pace * g / np.sqrt(s[part])

    def part_states(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The state in which each part of each document begins; see ``in_parts``."""
        counts = -(-sizes // PART)
        states = np.zeros((counts.sum(), self.hidden), np.float32)
        longest = np.argsort(-counts, kind="stable")[: (counts > 1).sum()]
        first, begin, cuts = (np.cumsum(counts) - counts)[longest], (np.cumsum(sizes) - sizes)[longest], counts[longest] - 1
        state = np.zeros((len(longest), self.hidden), np.float32)
        for cut in range(1, cuts.max(initial=0) + 1):
            live = int((cuts >= cut).sum())
            state = state[:live]
            for place in range((cut - 1) * PART, cut * PART, WINDOW):
                before = codes[begin[:live] + np.arange(place, min(place + WINDOW, cut * PART))[:, None] - 1]
                if place == 0:
                    before[0] = self.start
                for given in self.given(before).swapaxes(0, 1):
                    state = self.advance(state, given)[0]
            states[first[:live] + cut] = state
        return states

    def score(self, lanes: Lanes) -> np.ndarray:
        """Natural log probability of each document's word sequence."""
        state, totals = np.zeros((lanes.width, self.hidden), np.float32), np.zeros(lanes.documents)
        for place in range(0, len(lanes.live), WINDOW):
            window, states = lanes.window(place, WINDOW), []
            given = self.given(lanes.before[window])
            for t in range(place, min(place + WINDOW, len(lanes.live))):
                own = given[:, lanes.bounds[t] - window.start :][:, : lanes.live[t]]
                state = self.advance(lanes.opened(state[: lanes.live[t]], t), own)[0]
                states.append(state)
            totals += np.bincount(lanes.owner[window], self.judge(np.concatenate(states), lanes.now[window]), lanes.documents)
        return totals


def _log_softmax(scores: np.ndarray, chosen: np.ndarray, learning: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the chosen column of each row and, for learning, its gradient.

    The gradient is all probabilities, less 1 for the chosen column.
    """
    scores -= scores.max(axis=1, keepdims=True)
    flat, at = scores.reshape(-1), np.arange(0, scores.size, scores.shape[1]) + chosen
    picked = flat.take(at)
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    if learning:
        scores *= (1 / total)[:, None]
        flat[at] -= 1
    return picked - np.log(total), scores


def in_parts(sizes: np.ndarray) -> np.ndarray:
    """Sizes of the parts when every longer document is cut after each ``PART`` words."""
    counts = -(-sizes // PART)
    parts = np.full(counts.sum(), PART)
    parts[np.cumsum(counts) - 1] = sizes - (counts - 1) * PART
    return parts


class Lanes:
    """Word sequences end to end in lanes of similar length, the longest lanes first.

    A place has the words that lanes hold there, and ``now`` has those of one place
    after the other; ``live`` counts them, and ``before`` has the word before each.
    ``states`` has the state in which each sequence begins, zeros by default. A
    sequence with another one begins in the middle of a document.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, start: int, width: int = LANES, states: np.ndarray | None = None):
        self.documents, self.states = len(sizes), states
        order = np.argsort(-sizes, kind="stable")
        # Deal documents out to and fro, then let long lanes stand first.
        turn, spot = np.divmod(np.arange(len(sizes)), width)
        lane = np.empty(len(sizes), np.int64)
        lane[order] = np.where(turn % 2 == 0, spot, width - 1 - spot)
        loads = np.bincount(lane, sizes, width).astype(np.int64)
        rank = np.empty(width, np.int64)
        rank[np.argsort(-loads, kind="stable")] = np.arange(width)
        lane, loads = rank[lane], np.sort(loads)[::-1]
        self.width = int((loads > 0).sum())
        by_lane = np.argsort(lane, kind="stable")
        ahead = np.cumsum(sizes[by_lane]) - sizes[by_lane]
        first = np.empty(len(sizes), np.int64)
        first[by_lane] = ahead - (np.cumsum(loads) - loads)[lane[by_lane]]
        live = np.searchsorted(-loads, -np.arange(loads[0]), "left")
        bounds = np.append(0, np.cumsum(live))
        self.live, self.bounds = live.tolist(), bounds.tolist()
        begins = np.cumsum(sizes) - sizes
        at = bounds[np.arange(len(codes)) + np.repeat(first - begins, sizes)] + np.repeat(lane, sizes)
        self.now, self.owner = np.empty(len(codes), np.int16), np.empty(len(codes), np.int32)
        self.now[at], self.owner[at] = codes, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        # A lane's word before is as far back as the place before has words.
        back = np.repeat(np.append(0, live[:-1])[: len(live)], live)
        self.before = self.now[np.arange(len(codes)) - back]
        some = np.flatnonzero(sizes)
        anew = np.ones(len(some), bool) if states is None else ~states[some].any(axis=1)
        self.before[at[begins[some]]] = np.where(anew, start, codes[begins[some] - 1])
        # The lanes in which a sequence begins, place by place.
        some = some[np.lexsort((lane[some], first[some]))]
        self.begin_lanes, self.begin_owners = lane[some], some
        self.begin_bounds = np.searchsorted(first[some], np.arange(len(self.live) + 1)).tolist()

    def window(self, place: int, places: int) -> slice:
        """Where the words of some places are."""
        return slice(self.bounds[place], self.bounds[min(place + places, len(self.live))])

    def fresh(self, place: int) -> np.ndarray:
        """The lanes in which a sequence begins at ``place``."""
        return self.begin_lanes[self.begin_bounds[place] : self.begin_bounds[place + 1]]

    def opened(self, state: np.ndarray, place: int) -> np.ndarray:
        """The lanes' states, with those that begin a sequence at ``place`` replaced."""
        fresh = self.fresh(place)
        if len(fresh):
            state = state.copy()
            owners = self.begin_owners[self.begin_bounds[place] : self.begin_bounds[place + 1]]
            state[fresh] = 0 if self.states is None else self.states[owners]
        return state
