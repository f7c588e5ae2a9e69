"""A small network that predicts a masked token from the tokens on both sides of it.

The neighbours' embeddings feed one hidden layer. The output is a softmax in two levels, first over groups of
tokens and then over the members of the token's group, so a prediction costs the square root of the vocabulary.

Rare tokens share their members. As a neighbour, each therefore adds an embedding that is found by a hash of the whole
token. As a target, each takes a third softmax, over the beginnings of the tokens that share its member.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# A symbol has, from its lowest bits up: its member among all groups, and if it is rare, its beginning and its hash.
MEMBER_BITS, BEGINNING_BITS, HASH_BITS = 13, 5, 14
NUM_PREFIX_CLASSES = 1 << BEGINNING_BITS
_MEMBER_MASK = (1 << MEMBER_BITS) - 1

# The mean squares change slowly, so after the first steps they are measured only at this interval.
_STEPS_PER_RMS_UPDATE = 16
_RMS_DECAY = 0.99**_STEPS_PER_RMS_UPDATE
_MIN_GRADIENT_RMS = 0.1
_MAX_SAFE_EXP_SUM = 1e30
# BLAS multiplies this many rows where they lie. More it would copy first, which takes as long as the product.
_TILE_ROWS = 128


def encode_rare_symbols(
    members: np.ndarray, beginnings: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """The symbols of rare tokens. The hash 0 is kept for the frequent ones."""
    buckets = 1 + (hashes % np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
    return (buckets << BEGINNING_BITS | beginnings) << MEMBER_BITS | members


def init_weights(
    frequencies: np.ndarray,
    beginnings: np.ndarray,
    neighbours: int,
    width: int,
    hidden: int,
    seed: int,
) -> Weights:
    """A network that predicts the `frequencies`, given by group and member, whatever the neighbours are.

    `beginnings` has the frequency of each beginning for the first members, those that rare tokens share. The last
    embedding stands for the places beyond either end of a text. The last row of an output layer is its bias.
    """
    random = np.random.default_rng(seed)
    groups, members = frequencies.shape
    weights = {
        "embeddings": random.normal(0, 0.3, (frequencies.size + 1, width)),
        "hashed": random.normal(0, 0.03, (1 << HASH_BITS, width)),
        "hidden": random.normal(
            0, (neighbours * width) ** -0.5, (neighbours * width, hidden)
        ),
        "hidden_bias": np.zeros(hidden),
        "group": np.zeros((hidden + 1, groups)),
        "member": np.zeros((groups, hidden + 1, members)),
        "beginning": np.zeros((hidden + 1, NUM_PREFIX_CLASSES)),
        "counted_beginnings": np.log(
            beginnings / beginnings.sum(axis=1, keepdims=True)
        ),
    }
    weights["hashed"][0] = 0
    weights["group"][-1] = np.log(frequencies.sum(axis=1) / frequencies.sum())
    weights["member"][:, -1] = np.log(
        frequencies / frequencies.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """The network applied to `targets`, each with a row of neighbours in `contexts`.

    Inside, the rows are in the order of the targets' groups, so that a group takes one matrix product.
    """

    def __init__(self, weights: Weights, contexts: np.ndarray, targets: np.ndarray):
        group_count, units, member_count = weights["member"].shape
        groups = (targets & _MEMBER_MASK).astype(np.int16) // member_count
        self._weights = weights
        self._order = groups.argsort(kind="stable")
        groups = groups.take(self._order)
        targets = targets.take(self._order)
        neighbours = contexts.take(self._order, axis=0).ravel()
        self._neighbours = neighbours & _MEMBER_MASK
        self.hashes = neighbours >> MEMBER_BITS + BEGINNING_BITS
        inputs = weights["embeddings"].take(self._neighbours, axis=0)
        inputs += weights["hashed"].take(self.hashes, axis=0)
        self._inputs = inputs.reshape(len(targets), -1)

        self._activations = _tiled_matmul(self._inputs, weights["hidden"])
        self._activations += weights["hidden_bias"]
        self._hidden = hidden = np.empty((len(targets), units), inputs.dtype)
        hidden[:, :-1], hidden[:, -1] = (
            np.tanh(self._activations, out=self._activations),
            1,
        )

        by_member = np.empty((len(targets), member_count), inputs.dtype)
        bounds = groups.searchsorted(
            np.arange(group_count + 1, dtype=np.int16)
        ).tolist()
        self._runs = list(map(slice, bounds, bounds[1:]))
        self._by_group = [(hidden[own], by_member[own]) for own in self._runs]
        self._rare = (targets > _MEMBER_MASK).nonzero()[0]
        rare = targets.take(self._rare)
        self._rare_hidden = hidden.take(self._rare, axis=0)

        def member_logits() -> np.ndarray:
            for layer, (own, logits) in zip(weights["member"], self._by_group):
                own.dot(layer, logits)
            return by_member

        def beginning_logits() -> np.ndarray:
            counted = weights["counted_beginnings"].take(rare & _MEMBER_MASK, axis=0)
            return self._rare_hidden.dot(weights["beginning"]) + counted

        with np.errstate(over="ignore", invalid="ignore"):
            self._levels = (
                _Softmax(lambda: _tiled_matmul(hidden, weights["group"]), groups),
                _Softmax(
                    member_logits, (targets & _MEMBER_MASK) - groups * member_count
                ),
                _Softmax(
                    beginning_logits, rare >> MEMBER_BITS & NUM_PREFIX_CLASSES - 1
                ),
            )

    @property
    def log_chances(self) -> np.ndarray:
        """The log-probability of each target, in the order in which they were given."""
        of_group, of_member, of_beginning = (
            level.log_chances() for level in self._levels
        )
        log_chances = np.empty(len(self._order))
        log_chances[self._order] = of_group + of_member
        log_chances[self._order[self._rare]] += of_beginning
        return log_chances

    def gradients(self) -> Weights:
        """The slope of the summed negative log-probabilities along every weight that is learned.

        Of the `hashed` embeddings there is a row for each of the `hashes`.
        """
        weights = self._weights
        group_errors, _, beginning_errors = (level.errors() for level in self._levels)
        of_members = np.empty_like(weights["member"])
        blame = np.empty_like(self._activations)
        backwards = weights["member"][:, :-1].transpose(0, 2, 1)
        for rows, (own, errors), layer, slope in zip(
            self._runs, self._by_group, backwards, of_members
        ):
            errors.dot(layer, blame[rows])
            own.T.dot(errors, slope)
        _add_to_rows(
            blame,
            self._rare,
            _tiled_matmul(beginning_errors, weights["beginning"][:-1].T),
        )
        blame += _tiled_matmul(group_errors, weights["group"][:-1].T)
        flatness = np.square(self._activations)
        blame *= np.subtract(1, flatness, out=flatness)

        of_inputs = _tiled_matmul(blame, weights["hidden"].T).reshape(
            len(self._neighbours), -1
        )
        return {
            "embeddings": _scatter_sum(
                of_inputs, self._neighbours, len(weights["embeddings"])
            ),
            "hashed": of_inputs,
            "hidden": _weight_gradient(self._inputs, blame),
            "hidden_bias": np.einsum("ij->j", blame),
            "group": _weight_gradient(self._hidden, group_errors),
            "member": of_members,
            "beginning": self._rare_hidden.T.dot(beginning_errors),
        }


class Trainer:
    """Improves its own copy of the weights by RMSProp, with one step size for each embedding and each unit."""

    def __init__(self, weights: Weights, rate: float):
        # An unpickled array has a type object of its own, for which NumPy's scattered sums are many times slower.
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self._squares: Weights = {}
        self._sizes: Weights = {}
        self._rate = rate
        self._steps = 0
        self._measured = 0.0

    def step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Learn from one batch of masked tokens."""
        prediction = ForwardPass(self.weights, contexts, targets)
        slopes = prediction.gradients()
        # A hashed embedding is used too seldom to have a mean square.
        rare = (prediction.hashes > 0).nonzero()[0]
        moves = -self._rate * slopes.pop("hashed").take(rare, axis=0)
        _add_to_rows(self.weights["hashed"], prediction.hashes.take(rare), moves)
        if (
            self._steps < _STEPS_PER_RMS_UPDATE
            or not self._steps % _STEPS_PER_RMS_UPDATE
        ):
            self._measure(slopes)
        for name, slope in slopes.items():
            slope *= self._sizes[name]
            self.weights[name] -= slope
        self._steps += 1

    def _measure(self, slopes: Weights) -> None:
        self._measured = _RMS_DECAY * self._measured + 1
        for name, slope in slopes.items():
            unit = {"embeddings": -1, "hidden_bias": ()}.get(name, -2)
            squares = _RMS_DECAY * self._squares.get(name, 0) + np.square(slope).mean(
                unit, keepdims=True
            )
            sizes = self._rate / (np.sqrt(squares / self._measured) + _MIN_GRADIENT_RMS)
            self._squares[name], self._sizes[name] = (
                squares,
                np.broadcast_to(sizes, slope.shape).copy(),
            )


def _split_row_tiles(rows: np.ndarray) -> np.ndarray:
    return (
        rows[None]
        if len(rows) % _TILE_ROWS
        else rows.reshape(-1, _TILE_ROWS, rows.shape[1])
    )


def _tiled_matmul(rows: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """`rows @ layer`."""
    return (_split_row_tiles(rows) @ np.ascontiguousarray(layer)).reshape(
        -1, layer.shape[1]
    )


def _weight_gradient(inputs: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """`inputs.T @ errors`."""
    return (_split_row_tiles(inputs).transpose(0, 2, 1) @ _split_row_tiles(errors)).sum(
        axis=0
    )


def _scatter_sum(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The sum of the `values` of each of `count` rows. Where they pair up, two are scattered as one complex number."""
    sums = np.zeros((count, values.shape[1]), values.dtype)
    cell = values.dtype if values.shape[1] % 2 else np.result_type(values, 1j)
    for column, own in zip(sums.view(cell).T, values.view(cell).T):
        np.add.at(column, rows, own)
    return sums


def _add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """`table[rows] += values`, moving whole rows at once. Of the values for a repeated row, the last counts."""
    row_type = f"V{table.strides[0]}"
    table.view(row_type).put(rows, (table.take(rows, axis=0) + values).view(row_type))


class _Softmax:
    """The probabilities of the rows that `compute_logits` gives, each of which has one `wanted` column."""

    def __init__(self, compute_logits: Callable[[], np.ndarray], wanted: np.ndarray):
        logits = compute_logits()
        self._cells = np.arange(0, logits.size, logits.shape[1]) + wanted
        self._exponentiate(logits)
        # Finding each row's greatest value takes longer than all the rest, and is needed only for extreme logits.
        if (
            not 1 / _MAX_SAFE_EXP_SUM
            < self._totals.min(initial=1)
            <= self._totals.max(initial=1)
            < _MAX_SAFE_EXP_SUM
        ):
            logits = compute_logits()
            self._exponentiate(
                np.subtract(logits, logits.max(axis=1, keepdims=True), out=logits)
            )

    def _exponentiate(self, logits: np.ndarray) -> None:
        self._chosen = logits.take(self._cells)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.dot(np.ones(logits.shape[1], logits.dtype))

    def log_chances(self) -> np.ndarray:
        """The log-probability of each row's wanted column."""
        return self._chosen - np.log(self._totals)

    def errors(self) -> np.ndarray:
        """The probabilities, less 1 in the wanted columns. They take the place of the logits, so ask only once."""
        errors = np.multiply(self._odds, 1 / self._totals[:, None], out=self._odds)
        errors.ravel()[self._cells] -= 1
        return errors
