"""Flight and landing phases of the cube method for balanced sampling (Deville and Tillé, 2004).

``balancing_values`` has one row per unit and two columns: the document and word counts it adds if sampled.
"""

import numpy as np

MAX_LANDING_UNITS = 14
_ROUNDING_TOLERANCE = 1e-9


def _null_space_direction(
    first: list[float], second: list[float], third: list[float]
) -> tuple[float, float, float]:
    """Return an update direction for three inclusion probabilities that preserves both expected totals."""
    (a, x), (b, y), (c, z) = first, second, third
    direction = (b * z - c * y, c * x - a * z, a * y - b * x)
    return direction if any(direction) else (b, -a, 0.0)


def run_flight_phase(
    probabilities: np.ndarray,
    balancing_values: np.ndarray,
    rng: np.random.Generator,
    leave: int,
) -> np.ndarray:
    """Run a random walk in the constraints' null space until at most ``leave`` probabilities are fractional.

    ``leave`` must be at least 2. Each step updates three units by the largest feasible amount, choosing
    the sign so that every unit's expectation is preserved. This fixes at least one of them at 0 or 1
    (Chauvet and Tillé, 2006).
    """
    probs = probabilities.tolist()
    rows = balancing_values.tolist()
    pending_units = [
        unit for unit in reversed(range(len(probs))) if 0 < probs[unit] < 1
    ]
    active_units, draws = [], iter(rng.random(len(pending_units)).tolist())
    while len(pending_units) + len(active_units) > leave:
        active_units += [pending_units.pop() for _ in range(3 - len(active_units))]
        direction = _null_space_direction(*(rows[unit] for unit in active_units))
        unit_deltas = [
            (unit, delta)
            for unit, delta in zip(active_units, direction, strict=True)
            if delta
        ]
        max_forward = min(
            ((delta > 0) - probs[unit]) / delta for unit, delta in unit_deltas
        )
        max_backward = min(
            (probs[unit] - (delta < 0)) / delta for unit, delta in unit_deltas
        )
        step = (
            max_forward
            if next(draws) * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, delta in unit_deltas:
            probs[unit] += step * delta
            if not _ROUNDING_TOLERANCE < probs[unit] < 1 - _ROUNDING_TOLERANCE:
                probs[unit] = float(round(probs[unit]))
                active_units.remove(unit)
    return np.array(probs)


def run_landing_phase(
    probabilities: np.ndarray, balancing_values: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities by sampling from all possible 0/1 assignments.

    Each assignment is weighted by its likelihood and penalised by its deviation from the expected totals.
    """
    fractional_units = np.flatnonzero(probabilities % 1)
    if not len(fractional_units):
        return probabilities
    probs = probabilities[fractional_units]
    balancing_values = balancing_values[fractional_units]
    assignments = (
        np.arange(1 << len(fractional_units))[:, np.newaxis]
        >> np.arange(len(fractional_units))
        & 1
    )
    tolerance = np.array([0.5, max(0.5, 0.02 * np.median(balancing_values[:, 1]))])
    imbalance = (((assignments - probs) @ balancing_values / tolerance) ** 2).sum(
        axis=1
    )
    log_odds = assignments @ np.log(probs / (1 - probs)) - imbalance / 2
    rounded = probabilities.copy()
    rounded[fractional_units] = assignments[
        np.argmax(log_odds + rng.gumbel(size=len(assignments)))
    ]
    return rounded
