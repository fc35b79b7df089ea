"""A gated recurrent network that predicts the next word, in numpy.

Words are numbers below ``n_words`` for the frequent ones, and above for groups of rarer words. The
output is factored: a softmax over classes, and one over the words of the class where a class has
several. Groups are classes of their own. Classes hold about equal shares of the text, so frequent
words lie in small classes and cost little.

Texts run side by side in lanes, one after another in each lane. The state goes on from window to
window and starts anew with each text. Training follows the error back to the start of the window.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

WINDOW = 16


def class_borders(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Where each class of the words in order of frequency begins, and where the last one ends."""
    shares = np.cumsum(counts) / max(counts.sum(), 1)
    of_word = np.minimum((shares - counts / max(counts.sum(), 1) / 2) * n_classes, n_classes - 1).astype(int)
    return np.append(np.flatnonzero(np.diff(of_word, prepend=-1)), len(counts))


def _scores(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Scores whose exponentials and their sums are safe in single precision.

    States lie between -1 and 1, so the weights bound all scores. Each row's greatest one needs to be
    looked for only if they are large.
    """
    top = bias.max()
    scores = states @ weights
    scores += bias - top
    if np.abs(weights).sum(axis=0).max() > 40:
        scores -= scores.max(axis=1, keepdims=True)
    return scores


@dataclass
class Network:
    """Weights by name, and the first word of each class of several words."""

    weights: dict[str, np.ndarray]
    borders: np.ndarray

    @property
    def n_words(self) -> int:
        return int(self.borders[-1])

    @classmethod
    def new(cls, word_counts: np.ndarray, group_counts: np.ndarray, n_classes: int, size: int, seed: int = 1) -> Network:
        """A network that predicts every word by its frequency, whatever came before."""
        borders = class_borders(word_counts, n_classes)
        rng = np.random.default_rng(seed)
        n_inputs, n_outputs = len(word_counts) + len(group_counts), len(borders) - 1 + len(group_counts)
        in_class = np.add.reduceat(word_counts, borders[:-1])
        weights = {
            "inputs": rng.normal(0, 0.3, (n_inputs, 3 * size)),
            "state": rng.normal(0, size**-0.5, (size, 3 * size)),
            "gates": np.repeat([0.0, 1.0, 0.0], size),
            "classes": np.zeros((size, n_outputs)),
            "class_bias": np.log(np.concatenate([in_class, group_counts]) + 1.0),
            "words": np.zeros((len(word_counts), size)),
            "word_bias": np.log(word_counts + 1.0),
        }
        return cls({k: v.astype(np.float32) for k, v in weights.items()}, borders)

    def packed(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpacked(self, values: np.ndarray) -> Network:
        """The network of the same shape with these weights."""
        sizes = np.cumsum([w.size for w in self.weights.values()])[:-1]
        parts = zip(self.weights.items(), np.split(np.array(values, np.float32), sizes))
        return Network({name: part.reshape(w.shape) for (name, w), part in parts}, self.borders)

    def class_of(self, words: np.ndarray) -> np.ndarray:
        """The output class of each word or group."""
        own = np.searchsorted(self.borders, words, "right") - 1
        return np.where(words < self.n_words, own, words - self.n_words + len(self.borders) - 1)

    def run(self, inputs: np.ndarray, goes_on: np.ndarray, state: np.ndarray, learn: bool = False) -> tuple:
        """The states after each step of a window (steps, lanes), and with ``learn`` what the way back needs."""
        w, size = self.weights, state.shape[1]
        x = (w["inputs"] + w["gates"])[inputs]
        steps, lanes = inputs.shape
        kept = steps if learn else 1
        out = np.empty((steps, lanes, size), np.float32)
        before, own = np.empty((2, kept, lanes, size), np.float32)
        gates = np.empty((kept, lanes, 3 * size), np.float32)
        for step in range(steps):
            t = step if learn else 0
            np.multiply(state, goes_on[step, :, None], out=before[t])
            passed = before[t] @ w["state"]
            own[t] = passed[:, 2 * size :]
            gate = x[step, :, : 2 * size]
            gate += passed[:, : 2 * size]
            gate *= 0.5
            np.tanh(gate, out=gate)
            gate += 1.0
            gate *= 0.5
            gates[t, :, : 2 * size] = gate
            new = gates[t, :, 2 * size :]
            np.multiply(gate[:, :size], own[t], out=new)
            new += x[step, :, 2 * size :]
            np.tanh(new, out=new)
            state = out[step]
            np.subtract(before[t], new, out=state)
            state *= gate[:, size:]
            state += new
        return out, (before, gates, own)

    def _back(self, inputs, goes_on, kept, errors) -> dict[str, np.ndarray]:
        """Gradients of the recurrent part, given the errors of the states of a window."""
        before, gates, own = kept
        size = own.shape[2]
        reset, keep, new = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]
        of_keep = (before - new) * keep * (1 - keep)
        of_new = (1 - keep) * (1 - new * new)
        of_reset = own * reset * (1 - reset)
        moved = np.empty_like(gates)
        weights = self.weights["state"].T.copy()
        through = np.empty_like(moved)
        carried = np.zeros_like(errors[0])
        for t in range(len(errors) - 1, -1, -1):
            carried += errors[t]
            np.multiply(carried, of_new[t], out=moved[t, :, 2 * size :])
            np.multiply(carried, of_keep[t], out=moved[t, :, size : 2 * size])
            np.multiply(moved[t, :, 2 * size :], of_reset[t], out=moved[t, :, :size])
            through[t, :, : 2 * size] = moved[t, :, : 2 * size]
            np.multiply(moved[t, :, 2 * size :], reset[t], out=through[t, :, 2 * size :])
            carried *= keep[t]
            carried += through[t] @ weights
            carried *= goes_on[t, :, None]
        flat = moved.reshape(-1, 3 * size)
        order = np.argsort(inputs.ravel())
        read = inputs.ravel()[order]
        first = np.flatnonzero(np.diff(read, prepend=-1))
        return {
            "state": before.reshape(-1, size).T @ through.reshape(-1, 3 * size),
            "gates": flat.sum(axis=0),
            "inputs": (read[first], np.add.reduceat(flat[order], first)),
        }

    def output(self, states: np.ndarray, targets: np.ndarray, learn: bool = False):
        """Log-probabilities of the targets after these states; with ``learn`` also all gradients."""
        w = self.weights
        rows = np.arange(len(targets))
        classes = self.class_of(targets)
        logits = _scores(states, w["classes"], w["class_bias"])
        found = logits[rows, classes]
        np.exp(logits, out=logits)
        total = logits @ np.ones(logits.shape[1], logits.dtype)
        logs = found - np.log(total)
        if learn:
            logits /= -total[:, None]
            logits[rows, classes] += 1.0
            gradients = {"classes": states.T @ logits, "class_bias": logits.sum(axis=0)}
            gradients["words"], gradients["word_bias"] = np.zeros_like(w["words"]), np.zeros_like(w["word_bias"])
            errors = logits @ w["classes"].T
        sizes = np.diff(self.borders)
        shared = np.flatnonzero((targets < self.n_words) & (np.append(sizes, np.zeros(logits.shape[1] - len(sizes), int))[classes] > 1))
        order = shared[np.argsort(classes[shared], kind="stable")]
        cuts = np.searchsorted(classes[order], np.arange(len(sizes) + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            mine, a, b = order[cuts[i] : cuts[i + 1]], self.borders[i], self.borders[i + 1]
            own = states[mine]
            scores = _scores(own, w["words"][a:b].T, w["word_bias"][a:b])
            place = (np.arange(len(mine)), targets[mine] - a)
            found = scores[place]
            np.exp(scores, out=scores)
            total = scores @ np.ones(scores.shape[1], scores.dtype)
            logs[mine] += found - np.log(total)
            if learn:
                scores /= -total[:, None]
                scores[place] += 1.0
                gradients["words"][a:b] = scores.T @ own
                gradients["word_bias"][a:b] = scores.sum(axis=0)
                errors[mine] += scores @ w["words"][a:b]
        return (logs, errors, gradients) if learn else logs


@dataclass
class Lanes:
    """Texts laid out in lanes: places of their words by step and lane, -1 where a lane has ended."""

    places: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, width: int) -> Lanes:
        """Lay out texts of these lengths, the longest first, each in the lane that is shortest so far."""
        starts = np.cumsum(lengths) - lengths
        lanes = [(0, i, []) for i in range(min(width, len(lengths)))]
        for text in np.argsort(-lengths, kind="stable").tolist():
            size, i, texts = lanes[0]
            texts.append(text)
            heapq.heapreplace(lanes, (size + int(lengths[text]), i, texts))
        lanes.sort(key=lambda lane: -lane[0])
        places = np.full((lanes[0][0] if lanes else 0, len(lanes)), -1, np.int64)
        goes_on = np.ones(places.shape, np.float32)
        for i, (size, _, texts) in enumerate(lanes):
            places[:size, i] = np.concatenate([np.arange(starts[t], starts[t] + lengths[t]) for t in texts])
            goes_on[np.cumsum([0, *lengths[texts[:-1]]]), i] = 0.0
        return cls(places, goes_on)

    @classmethod
    def even(cls, lengths: np.ndarray, width: int) -> Lanes:
        """Lay out texts in lanes of equal length, whose borders may cut a text in two."""
        total = int(lengths.sum())
        steps = -(-total // width)
        places = np.arange(steps * width).reshape(-1, steps)
        goes_on = np.ones(places.size, np.float32)
        goes_on[np.cumsum(lengths) - lengths] = 0.0
        goes_on[::steps] = 0.0
        used = -(-total // max(steps, 1))
        return cls(np.where(places < total, places, -1)[:used].T, goes_on.reshape(-1, steps)[:used].T)

    def windows(self, steps: int):
        """Windows (places, goes_on), each with only the lanes that haven't ended."""
        for at in range(0, len(self.places), steps):
            active = int((self.places[at] >= 0).sum())
            yield self.places[at : at + steps, :active], self.goes_on[at : at + steps, :active]


def log_likelihoods(network: Network, words: np.ndarray, lengths: np.ndarray, end: int, width: int = 256) -> np.ndarray:
    """The log-probability of every word given those before it in its text; texts end with ``end``."""
    before = np.concatenate([[end], words[:-1]])
    logs = np.zeros(len(words), np.float32)
    state = np.zeros((width, network.weights["state"].shape[0]), np.float32)
    for places, goes_on in Lanes.of(lengths, width).windows(4 * WINDOW):
        out, _ = network.run(before[places], goes_on, state[: places.shape[1]])
        state = out[-1]
        real = places >= 0
        logs[places[real]] = network.output(out[real], words[places[real]])
    return logs


class Trainer:
    """Learns from texts by steps whose size shrinks with the gradients seen so far (Adagrad)."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate = network, rate
        self.seen = {name: np.full(w.shape, 1e-4, np.float32) for name, w in network.weights.items()}

    def packed(self) -> np.ndarray:
        """The weights and all that later steps depend on, in one array."""
        seen = Network(self.seen, self.network.borders)
        return np.concatenate([self.network.packed(), seen.packed()])

    def unpacked(self, values: np.ndarray) -> Trainer:
        """A trainer of the same shape that goes on from there."""
        weights, seen = np.split(values, 2)
        other = Trainer(self.network.unpacked(weights), self.rate)
        other.seen = self.network.unpacked(seen).weights
        return other

    def _step(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        seen = self.seen[name]
        seen[rows] += gradient * gradient
        self.network.weights[name][rows] += self.rate * gradient / np.sqrt(seen[rows])

    def learn(self, words: np.ndarray, lengths: np.ndarray, end: int, width: int) -> float:
        """One pass over the texts; returns the sum of log-probabilities that the words had."""
        network = self.network
        before = np.concatenate([[end], words[:-1]])
        state = np.zeros((width, network.weights["state"].shape[0]), np.float32)
        total = 0.0
        for places, goes_on in Lanes.even(lengths, width).windows(WINDOW):
            inputs = before[places]
            out, kept = network.run(inputs, goes_on, state[: places.shape[1]], learn=True)
            state = out[-1]
            real = places >= 0
            logs, errors, gradients = network.output(out[real], words[places[real]], learn=True)
            total += float(logs.sum())
            all_errors = np.zeros_like(out)
            all_errors[real] = errors
            gradients |= network._back(inputs, goes_on, kept, all_errors)
            scale = np.float32(1.0 / len(logs))
            rows, values = gradients.pop("inputs")
            self._step("inputs", values * scale, rows)
            for name, gradient in gradients.items():
                self._step(name, gradient * scale)
        return total
