"""Exchange clustering of a bigram table (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998)."""

import numpy as np

# Convergence threshold: stop once a sweep improves the per-token log-likelihood by at most this.
MIN_GAIN = 1e-4

# Maximum count of a rare word, whose gains are bounded before they are computed exactly, and a
# tolerance that exceeds the single-precision rounding error of that bound.
MAX_RARE_COUNT = 24
ROUNDING_TOLERANCE = 1e-2

# A cell is considered sparse below this fraction of the mean cell count. Affects performance only.
SPARSE_DENSITY_THRESHOLD = 1 / 16


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate the counts in ``bigrams`` by left and right class."""
    membership = np.eye(n_classes)[assignments]
    return membership.T @ bigrams @ membership


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, min_gain: float = MIN_GAIN
) -> np.ndarray:
    """Assign a class to each unit of a square count matrix by moving one unit at a time.

    Each unit moves to the class that maximises the corpus likelihood under the class bigram model.
    Stops once a sweep improves the per-token log-likelihood by at most ``min_gain``. No move lowers
    the likelihood, so this always converges. Class 0 is reserved for unit 0, the text boundary.
    """
    bigrams = bigrams.astype(np.float64)
    counts = bigrams.sum(axis=0)
    movable_units = 1 + np.argsort(-counts[1:], kind="stable")
    assignments = np.zeros(len(counts), np.int64)
    assignments[movable_units] = 1 + np.arange(len(movable_units)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, assignments, n_classes)

    sweep_gain = np.inf
    while sweep_gain > min_gain * counts.sum():
        sweep_gain = 0.0
        for unit in movable_units[counts[movable_units] > 0]:
            old_class = assignments[unit]
            self_loops = bigrams[unit, unit]
            right_counts = np.bincount(assignments, bigrams[unit], n_classes)
            left_counts = np.bincount(assignments, bigrams[:, unit], n_classes)
            right_counts[old_class] -= self_loops
            left_counts[old_class] -= self_loops
            _add_unit(
                class_bigrams, old_class, -left_counts, -right_counts, -self_loops
            )
            gains = _compute_class_gains(
                class_bigrams, left_counts, right_counts, self_loops
            )
            assignments[unit] = new_class = 1 + gains[1:].argmax()
            _add_unit(class_bigrams, new_class, left_counts, right_counts, self_loops)
            sweep_gain += gains[new_class] - gains[old_class]
    return assignments


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=0)).sum()


def select_improving_changes(
    class_bigrams: np.ndarray, changes: dict[int, np.ndarray]
) -> tuple[list[int], float]:
    """Greedily select the ``changes`` that improve the log-likelihood when applied cumulatively.

    Changes are tried in descending order of individual gain. Returns the selected keys and the sum
    of all positive individual gains.
    """
    best_score, selected_keys = log_likelihood(class_bigrams), []
    individual_gains = {
        key: log_likelihood(class_bigrams + changes[key]) - best_score
        for key in sorted(changes)
    }
    for key in sorted(individual_gains, key=individual_gains.get, reverse=True):
        if (score := log_likelihood(class_bigrams + changes[key])) > best_score:
            class_bigrams, best_score = class_bigrams + changes[key], score
            selected_keys.append(key)
    return selected_keys, sum(max(gain, 0) for gain in individual_gains.values())


def may_move(
    class_bigrams: np.ndarray,
    neighbours: np.ndarray,
    word_counts: np.ndarray,
    old_classes: np.ndarray,
) -> np.ndarray:
    """Return a mask that is False for rare words :func:`find_best_classes` is certain not to move.

    The words occur ``word_counts`` times, at most ``MAX_RARE_COUNT``, and never follow themselves.
    Each occurrence has two ``neighbours``: the preceding class, and the following class offset by
    the number of classes. Because ``n log n`` is convex, the per-token average at the maximum
    count is an upper bound on a token's gain in a cell and a lower bound on its loss. Both bounds
    can therefore be computed by summing rows of a lookup table.
    """
    word_ids = np.arange(len(old_classes))
    class_totals = class_bigrams.sum(axis=0)
    max_delta = MAX_RARE_COUNT * (1 + np.eye(len(class_bigrams)))
    baseline = _n_log_n(class_bigrams)
    max_gain = (_n_log_n(class_bigrams + max_delta) - baseline) / max_delta
    min_loss = (baseline - _n_log_n(class_bigrams - max_delta)) / max_delta
    max_gain = (
        np.vstack((max_gain, max_gain.T)) - _n_log_n_delta(class_totals, 1)
    ).astype(np.float32)
    min_loss = np.vstack((min_loss, min_loss.T)) - _n_log_n_delta(class_totals - 1, 1)
    word_idx = np.repeat(word_ids, 2 * word_counts)
    stay_bounds = np.bincount(
        word_idx,
        min_loss.take(neighbours * len(class_bigrams) + old_classes.take(word_idx)),
        len(old_classes),
    )

    # Sort by descending count so that the words with neighbours remaining always form a prefix.
    order = np.argsort(
        word_counts.astype(np.min_scalar_type(MAX_RARE_COUNT)), kind="stable"
    )[::-1]
    starts = 2 * (np.cumsum(word_counts) - word_counts).take(order)
    move_bounds = np.zeros((len(old_classes), len(class_bigrams)), np.float32)
    prefix_lengths = len(old_classes) - np.cumsum(np.bincount(word_counts))[:-1]
    for offset, n in enumerate(np.repeat(prefix_lengths, 2).tolist()):
        move_bounds[:n] += max_gain.take(neighbours[offset:].take(starts[:n]), axis=0)
    move_bounds[:, 0] = move_bounds[word_ids, old_classes[order]] = -np.inf
    best_move_bounds = np.empty(len(old_classes))
    best_move_bounds[order] = move_bounds[word_ids, move_bounds.argmax(axis=1)]
    return best_move_bounds + ROUNDING_TOLERANCE > stay_bounds


def may_gain(
    class_bigrams: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
    old_classes: np.ndarray,
) -> np.ndarray:
    """Return a mask that is False for words :func:`find_best_classes` is certain not to move.

    Applies to words of any count. Adding ``a`` to a cell with count ``p`` gains ``a (1 + log p)``
    plus at most ``a * a / 2p``. Removing ``a`` loses the same linear term minus at most
    ``a * a / p``. Matrix products therefore bound the gains for all classes without per-word
    logarithms. A word can contribute to the diagonal in three ways, and the square of their sum is
    at most three times the sum of their squares.
    """
    word_ids = np.arange(len(old_classes))
    n_classes = len(class_bigrams)
    class_totals = class_bigrams.sum(axis=0)
    word_counts = contexts[:, 0].sum(axis=1)
    non_self_contexts = contexts.copy()
    non_self_contexts[word_ids, :, old_classes] -= self_loops[:, None]
    deltas = np.column_stack((non_self_contexts.reshape(-1, 2 * n_classes), self_loops))
    squared_deltas = deltas**2

    def compute_bound_terms(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slope = 1 + np.log(cells)
        curvature = (0.5 + np.eye(n_classes)) / cells
        linear = deltas @ np.vstack((slope, slope.T, slope.diagonal()))
        return linear, squared_deltas @ np.vstack(
            (curvature, curvature.T, curvature.diagonal())
        )

    linear, quadratic = compute_bound_terms(np.maximum(class_bigrams, 1))
    stay_bounds = (
        linear[word_ids, old_classes]
        - 2 * quadratic[word_ids, old_classes]
        - 2 * word_counts * _n_log_n_delta(class_totals - 1, 1)[old_classes]
    )
    # The quadratic bound is loose for sparse cells. Gain increases with the cell count, so clamping
    # counts to a minimum still gives a valid upper bound.
    clamped_bounds = np.add(
        *compute_bound_terms(
            np.maximum(
                class_bigrams, 1 + SPARSE_DENSITY_THRESHOLD * class_bigrams.mean()
            )
        )
    )
    move_bounds = np.minimum(linear + quadratic, clamped_bounds) - np.outer(
        2 * word_counts, _n_log_n_delta(class_totals, 1)
    )
    move_bounds[:, 0] = move_bounds[word_ids, old_classes] = -np.inf
    return move_bounds.max(axis=1) + ROUNDING_TOLERANCE > stay_bounds


def find_best_classes(
    class_bigrams: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
    old_classes: np.ndarray,
) -> np.ndarray:
    """Return the best class for each word, assuming no other word moves.

    Applies the moves to ``class_bigrams`` in place. ``contexts`` counts the classes before and
    after each word, including its ``self_loops``.
    """
    word_ids = np.arange(len(old_classes))
    n_classes = len(class_bigrams)
    word_counts = contexts[:, 0].sum(axis=1)
    class_totals = class_bigrams.sum(axis=0)
    diagonal = class_bigrams.diagonal()
    contexts[word_ids, :, old_classes] -= self_loops[:, None]
    left_counts = contexts[:, 0]
    right_counts = contexts[:, 1]

    # Most words have few neighbours and small counts, so evaluate each (count, context) pair once.
    stacked_bigrams = np.vstack((class_bigrams, class_bigrams.T))
    flat_contexts = contexts.reshape(len(old_classes), -1)
    word_idx, context_idx = np.divmod(np.flatnonzero(flat_contexts != 0), 2 * n_classes)
    deltas = flat_contexts[word_idx, context_idx]
    unique_keys, key_idx = np.unique(
        deltas.astype(np.int64) * 2 * n_classes + context_idx, return_inverse=True
    )
    key_deltas, key_contexts = np.divmod(unique_keys, 2 * n_classes)
    cell_gains = (
        _n_log_n(stacked_bigrams[key_contexts] + key_deltas[:, None])
        - _n_log_n(stacked_bigrams)[key_contexts]
    )
    cell_gains[np.arange(len(unique_keys)), key_contexts % n_classes] = 0
    unique_counts, count_idx = np.unique(word_counts, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_totals, unique_counts[:, None]))[count_idx]
    gains += _segment_sums(
        cell_gains, key_idx, np.bincount(word_idx, minlength=len(old_classes))
    )

    # Moving to a neighbour's class adds to the diagonal and to cells the word was removed from.
    move_words, targets = np.divmod(
        np.flatnonzero(left_counts + right_counts + self_loops[:, None] != 0), n_classes
    )
    sources = old_classes[move_words]
    incoming = left_counts[move_words, targets]
    outgoing = right_counts[move_words, targets]
    correction = _n_log_n_delta(
        diagonal[targets], incoming + outgoing + self_loops[move_words]
    )
    for cell, removed, added in (
        (class_bigrams[targets, sources], incoming, right_counts),
        (class_bigrams[sources, targets], outgoing, left_counts),
    ):
        correction += _n_log_n_delta(
            cell - removed, added[move_words, sources]
        ) - _n_log_n_delta(cell, added[move_words, sources])
    gains[move_words, targets] += correction

    reinsertion_gains = _n_log_n_delta(
        stacked_bigrams[context_idx, old_classes[word_idx]] - deltas, deltas
    ) * (context_idx % n_classes != old_classes[word_idx])
    intra_class_counts = (
        left_counts[word_ids, old_classes]
        + right_counts[word_ids, old_classes]
        + self_loops
    )
    stay_gains = _n_log_n_delta(
        diagonal[old_classes] - intra_class_counts, intra_class_counts
    ) - 2 * _n_log_n_delta(class_totals[old_classes] - word_counts, word_counts)
    # Only move a word if the improvement exceeds floating-point error.
    tolerance = 1e-14 * _n_log_n(class_totals.sum())
    gains[word_ids, old_classes] = (
        stay_gains
        + np.bincount(word_idx, reinsertion_gains, len(old_classes))
        + tolerance
    )
    new_classes = 1 + gains[:, 1:].argmax(axis=1)

    for sign, assignments in ((1, new_classes), (-1, old_classes)):
        cells = np.bincount(
            context_idx * n_classes + assignments[word_idx], deltas, 2 * n_classes**2
        )
        left_bigrams, right_bigrams = cells.reshape(2, n_classes, n_classes)
        class_bigrams += sign * (
            left_bigrams
            + right_bigrams.T
            + np.diag(np.bincount(assignments, self_loops, n_classes))
        )
    return new_classes


def _segment_sums(
    table: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows ``table[row_indices]`` over consecutive segments of the given ``lengths``.

    Segments are zero-padded to a power of two so they can be summed in a few vectorised steps.
    """
    table, row_indices = np.vstack((table, np.zeros_like(table[:1]))), np.append(
        row_indices, len(table)
    )
    starts = np.cumsum(lengths) - lengths
    exponents = np.frexp(lengths - 1)[1]
    sums = np.empty((len(lengths), table.shape[1]), table.dtype)
    for exponent in np.flatnonzero(np.bincount(exponents)):
        segments = np.flatnonzero(exponents == exponent)
        offsets = np.arange(2**exponent)[:, None]
        positions = np.where(
            offsets < lengths[segments], starts[segments] + offsets, -1
        )
        sums[segments] = table.take(row_indices[positions], axis=0).sum(axis=0)
    return sums


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, delta) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _add_unit(
    class_bigrams: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id, :] += right_counts
    class_bigrams[class_id, class_id] += self_loops


def _compute_class_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned unit to each class."""
    cell_gains = _n_log_n_delta(class_bigrams, right_counts) + _n_log_n_delta(
        class_bigrams.T, left_counts
    )
    np.fill_diagonal(
        cell_gains,
        _n_log_n_delta(
            class_bigrams.diagonal(), left_counts + right_counts + self_loops
        ),
    )
    return cell_gains.sum(axis=1) - 2 * _n_log_n_delta(
        class_bigrams.sum(axis=0) + right_counts, left_counts.sum() + self_loops
    )
