"""A gap-tolerant string kernel over words and the support vector machine that is trained with it.

The kernel counts three-character subsequences that two words share.  The characters need not be
adjacent: every skipped character multiplies a count by ``GAP_DECAY``, and punctuation only ever
counts as skipped, so ``id*iot`` stays close to ``idiot``.  White space on both sides of a word is its
first and last character.  A subsequence spans at most ``SPAN`` characters, which keeps the feature
space small enough (64^3 subsequences) to hold a trained machine as one table of weights: a text
of any length is then scored in one pass over its characters.
"""

from __future__ import annotations

import re

import numpy as np

GAP_DECAY = 0.6
SPAN = 5
FEATURES = 1 << 18

#: Offsets of the second and third character of a subsequence, and its weight.
_GAPS = [(a, b, GAP_DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]
_SPACE, _SKIPPED = 0, 63
_SPELLED_OUT = re.compile(r"(?<!\S)(\w) (?=\w(?!\S))")


def _alphabet() -> np.ndarray:
    """Six-bit code of every character below 65,536."""
    points = np.arange(1 << 16)
    codes = 37 + points % 26
    codes[:192] = _SKIPPED
    codes[0x2000:0x2070] = _SKIPPED
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    codes[ord("0"):ord("9") + 1] = np.arange(27, 37)
    codes[[9, 10, 11, 12, 13, 32, 0x85, 0xA0]] = _SPACE
    return codes.astype(np.int32)


_CODES = _alphabet()


def normalized(text: str) -> str:
    """Lower case, with words that are spelled out in single characters (``i d i o t``) put together."""
    return _SPELLED_OUT.sub(r"\1", text.lower())


def encode(text: str) -> np.ndarray:
    """Character codes of ``text``, with white space on both sides."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CODES[points & 0xFFFF]


def _subsequences(codes: np.ndarray):
    """Per gap pattern: the subsequence starting at each character, and its weight there (0: leaves the word)."""
    n = len(codes)
    spaces = np.flatnonzero(codes == _SPACE)
    following = np.searchsorted(spaces, np.arange(n), side="right")
    room = np.append(spaces, n - 1)[following] - np.arange(n)
    padded = np.concatenate([codes, np.full(SPAN, _SKIPPED, dtype=np.int32)])
    usable = padded != _SKIPPED
    for a, b, weight in _GAPS:
        second, third = slice(a, a + n), slice(b, b + n)
        held = usable[:n] & usable[second] & usable[third] & (room >= b)
        yield (codes << 12) | ((padded[second] & 63) << 6) | padded[third], held * np.float32(weight)


def _by_word(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the characters of each word (runs of white space give words of none)."""
    return np.add.reduceat(values, np.flatnonzero(codes == _SPACE), axis=0)[:-1]


def word_scores(table: np.ndarray, text: str) -> np.ndarray:
    """Product of ``table`` (a row, or a number, per subsequence) with each word's unit-length feature vector."""
    codes = encode(text)
    total, squares = 0, 0
    for found, weight in _subsequences(codes):
        row = table[found]
        total = total + (row * weight if row.ndim == 1 else row * weight[:, None])
        squares = squares + weight * weight
    length = np.sqrt(np.maximum(_by_word(codes, squares), 1e-6))
    sums = _by_word(codes, total)
    return sums / (length if sums.ndim == 1 else length[:, None])


def _landmark_table(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length feature vectors, a column per landmark word, with rows only for the subsequences they have.

    The first array gives each subsequence's row; row 0 is empty.
    """
    found = [list(_subsequences(encode(word))) for word in landmarks]
    used = np.unique(np.concatenate([at[weight > 0] for word in found for at, weight in word]))
    index = np.zeros(FEATURES, dtype=np.int32)
    index[used] = np.arange(1, len(used) + 1)
    rows = np.zeros((len(used) + 1, len(landmarks)), dtype=np.float32)
    for column, word in enumerate(found):
        for at, weight in word:
            np.add.at(rows[:, column], index[at], weight)
        rows[:, column] /= max(float(np.linalg.norm(rows[:, column])), 1e-6)
    return index, rows


def fit_hinge(x: np.ndarray, y: np.ndarray, weigh: np.ndarray, cost: float, rounds: int = 20) -> np.ndarray:
    """Weights (the last is the constant) of a linear support vector machine with squared hinge loss.

    Labels are -1 and 1, and both classes weigh the same in all.  Each round moves
    towards the least-squares solution for the rows inside the margin.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    weigh = weigh * np.where(y > 0, 0.5 / weigh[y > 0].sum(), 0.5 / weigh[y < 0].sum()) * len(y)
    loss = lambda w: w @ w / cost + weigh @ np.maximum(0, 1 - y * (x @ w)) ** 2
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        held = x[inside] * weigh[inside, None]
        step = np.linalg.solve(np.eye(x.shape[1]) / cost + held.T @ x[inside], held.T @ y[inside]) - w
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        if np.abs(step).max() <= 1e-6:
            break
        w = w + step
    return w


def fit_kernel_machine(
    landmarks: list[str], words: list[str], labels: np.ndarray, weigh: np.ndarray, cost: float = 10.0
) -> np.ndarray:
    """Train on ``words``, each of its own weight, in the Nyström space of the ``landmarks``; gives a weight per subsequence.

    ``word_scores`` of the result are the machine's decision values without their constant.
    """
    compact, marks = _landmark_table(landmarks)
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    keep = values > 1e-3
    project = vectors[:, keep] / np.sqrt(values[keep])
    near = np.vstack([_nearness(compact, marks, words[i:i + 512]) for i in range(0, len(words), 512)])
    w = fit_hinge(near @ project, labels, weigh, cost)
    return (marks @ (project @ w[:-1])).astype(np.float32)[compact]


def _nearness(compact: np.ndarray, marks: np.ndarray, words: list[str]) -> np.ndarray:
    """Kernel value of each word with each landmark."""
    return word_scores(_Indexed(compact, marks), " ".join(words))


class _Indexed:
    """Rows of a small table, looked up through an index over all subsequences."""

    def __init__(self, index: np.ndarray, rows: np.ndarray):
        self.index, self.rows = index, rows

    def __getitem__(self, found: np.ndarray) -> np.ndarray:
        return self.rows[self.index[found]]
