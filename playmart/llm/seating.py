"""Vectorized Gibbs sampling of table counts for Chinese restaurant processes.

A seating arrangement is summarized by each dish's table count t and customer count c. Given an
auxiliary Gamma variable g for the restaurant and the dish's parent probability p, the table counts
are independent, with P(t) proportional to S(c, t) * (discount * g * p)**t, where S is the
generalized Stirling number (Teh 2006; Buntine and Hutter 2012). A full sweep therefore takes only a
few array operations, and a restaurant's dishes need not be in the same partition.

Every draw is a deterministic function of a key, so it is unaffected by partitioning or task retries.
"""

from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import GOLDEN_GAMMA, mix64

# Maximum customer count for exact sampling. Larger counts use a saddle-point approximation.
EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength < self.discount:
            raise ValueError(
                "the discount must lie between 0 and 1, and not above the strength"
            )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the posterior predictive probability of a dish."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts that follow the prior's power-law growth."""
        return np.floor(customers**self.discount).astype(np.int64)

    def draw_appeal(self, total_tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sample each restaurant's new-table weight, before scaling by the parent probability."""
        return self.discount * _sample_gamma(
            self.strength / self.discount + total_tables, keys
        )

    def draw_tables(self, customers: np.ndarray, weights: np.ndarray, keys: np.ndarray):
        """Sample each dish's table count given its new-table weight."""
        tables = np.minimum(customers, 1)
        order = np.argsort(
            np.minimum(customers, EXACT_CUSTOMERS + 1).astype("u1"), kind="stable"
        )
        ends = np.cumsum(
            np.bincount(np.minimum(customers, EXACT_CUSTOMERS + 1), minlength=2)
        )
        log_stirling = np.zeros(1)
        for count in range(2, min(len(ends), EXACT_CUSTOMERS + 1)):
            # Stirling recurrence: the last customer joins one of t tables or starts a new one.
            log_existing = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
            )
            dishes = order[ends[count - 1] : ends[count]]
            logits = log_stirling + np.log(weights[dishes, None]) * np.arange(count)
            cum_weights = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[dishes] += (
                cum_weights < cum_weights[:, -1:] * uniform(keys[dishes], 0)[:, None]
            ).sum(axis=1)
        frequent = np.flatnonzero(customers > EXACT_CUSTOMERS)
        tables[frequent] = self._draw_many(
            customers[frequent], weights[frequent], keys[frequent]
        )
        return tables

    def _draw_many(self, customers: np.ndarray, weights: np.ndarray, keys: np.ndarray):
        """Sample table counts for large customer counts using a saddle-point approximation.

        Table sizes are exponentially tilted by z so that their expected sum is the customer count.
        z solves weight * z * (1 - z)**(discount - 1) = customers, found by bisection on its logit.
        """
        logit = np.zeros(len(customers))
        for step in 2.0 ** np.arange(12, -24, -1):
            log_size = (1 - self.discount) * np.logaddexp(0, logit) - np.logaddexp(
                0, -logit
            )
            logit += np.where(log_size < np.log(customers / weights), step, -step)
        expected = (
            weights / self.discount * -np.expm1(-self.discount * np.logaddexp(0, logit))
        )
        dispersion = 1 + (1 - self.discount) * np.exp(np.minimum(logit, 500))
        stddev = np.sqrt(np.maximum(expected - customers / dispersion, 0))
        mean = 1 + expected * (1 - 1 / customers)
        return np.clip(np.rint(mean + stddev * _sample_normal(keys, 0)), 1, customers)


def derive_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Derive independent random keys from `keys` and a salt."""
    return mix64(keys.astype(np.uint64) * GOLDEN_GAMMA + np.uint64(salt))


def uniform(keys: np.ndarray, counter: int) -> np.ndarray:
    """Return a uniform sample in the open interval (0, 1), determined by each key and `counter`."""
    return ((derive_keys(keys, counter) >> np.uint64(12)) + 0.5) / 2.0**52


def _sample_normal(keys: np.ndarray, counter: int) -> np.ndarray:
    return np.sqrt(-2 * np.log(uniform(keys, counter))) * np.cos(
        2 * np.pi * uniform(keys, counter + 1)
    )


def _sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample Gamma variates with shape >= 1 by rejection sampling (Marsaglia and Tsang 2000)."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    attempt = 0
    while len(pending):
        scale = shapes[pending] - 1 / 3
        normal = _sample_normal(keys[pending], 3 * attempt)
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-30) ** 3
        log_accept_prob = normal**2 / 2 + scale * (1 - cube + np.log(cube))
        samples[pending] = scale * cube
        pending = pending[
            np.log(uniform(keys[pending], 3 * attempt + 2)) >= log_accept_prob
        ]
        attempt += 1
    return samples
