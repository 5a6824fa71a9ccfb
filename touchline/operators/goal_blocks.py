"""Solve attack and defence ratings per block, holding the ratings of shared teams fixed.

A block of n teams has 2n variables: n attack ratings followed by n defence ratings. Blocks of the
same size are batched for vectorized NumPy operations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Prior pseudo-count added to each team's observed and expected goals, both scored and conceded.
PRIOR_GOALS = 5

# Convergence tolerance. Each rating's relative error is at most GOAL_RESIDUAL / PRIOR_GOALS.
GOAL_RESIDUAL = 5e-4

# Realistic scores converge in about five steps; extreme ones (e.g. a billion goals) need many more.
MAX_NEWTON_STEPS = 1000

ATTACK, DEFENCE = "A", "D"

SHARED_LINKS_SCHEMA = """season string, unknown string, other string, weight double,
                  rating double, goals bigint, exposure double"""
TEAM_RATINGS_SCHEMA = """season string, team string, n_matches bigint, gf bigint, ga bigint,
                  attack double, defence double"""

# A Newton step always improves the fit if no log rating changes by more than this.
_SAFE_STEP = 0.75
_BLOCKS_PER_BATCH = 128


def shared_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's terms of the shared-variable Newton system (``SHARED_LINKS_SCHEMA``)."""
    return (block_batch.shared_links() for block_batch in _solve_block_batches(batches))


def team_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ratings and totals for each team in each block (``TEAM_RATINGS_SCHEMA``)."""
    return (block_batch.team_ratings() for block_batch in _solve_block_batches(batches))


class _BlockBatch:
    """A batch of blocks with the same team count. Axis 0 of every array indexes the block."""

    def __init__(self, blocks: pa.RecordBatch, n: int):
        self._n = n
        self._seasons = blocks["season"]
        self._teams = blocks["teams"].flatten()
        shape = len(blocks), 2 * n
        self._weights = np.zeros((*shape, 2 * n))
        self._goals = np.zeros(shape, np.int64)
        self._n_matches = np.zeros((len(blocks), n), np.int64)
        block, pairing = _entries(blocks["pairings"])
        home_mean, away_mean = (
            blocks[f"{venue}_mean"].to_numpy()[block] for venue in ("home", "away")
        )
        for team, opponent in ("first", "second"), ("second", "first"):
            attack = pairing[team]
            defence = n + pairing[opponent]
            n_home = pairing[f"{team}_at_home"]
            n_away = pairing[f"{opponent}_at_home"]
            weight = n_home * home_mean + n_away * away_mean
            self._weights[block, attack, defence] = self._weights[
                block, defence, attack
            ] = weight
            np.add.at(self._n_matches, (block, attack), n_home + n_away)
            for var_idx in attack, defence:
                np.add.at(self._goals, (block, var_idx), pairing[f"{team}_goals"])

        self._ratings = np.ones(shape)
        self._is_own = np.ones(shape, bool)
        block, shared = _entries(blocks["shared"])
        for role, var_idx in ("attack", shared["place"]), (
            "defence",
            n + shared["place"],
        ):
            self._ratings[block, var_idx], self._is_own[block, var_idx] = (
                shared[role],
                False,
            )

    def solve(self) -> None:
        """Fit block-local ratings by alternating coordinate updates with a damped Newton step.

        Each block takes two more steps after converging, because shared teams accumulate error
        from many blocks.
        """
        converged_steps = np.zeros(len(self._ratings), int)
        is_attack = np.arange(2 * self._n) < self._n
        for _ in range(MAX_NEWTON_STEPS):
            if not (active := np.flatnonzero(converged_steps < 2)).size:
                return
            weights = self._weights[active]
            is_local = self._is_own[active]
            ratings = self._ratings[active]
            observed = PRIOR_GOALS + self._goals[active]
            for role_mask in is_attack, ~is_attack:
                exposure = PRIOR_GOALS + _weighted_rating_sums(weights, ratings)
                ratings = np.where(is_local & role_mask, observed / exposure, ratings)
            exposure = PRIOR_GOALS + _weighted_rating_sums(weights, ratings)
            residual = is_local * (observed / ratings - exposure)
            matrix = _build_local_matrix(weights, exposure / ratings, is_local)
            step = np.linalg.solve(matrix, residual[..., None])[..., 0] / ratings
            damping = np.maximum(
                np.abs(step).max(axis=1, keepdims=True) / _SAFE_STEP, 1
            )
            self._ratings[active] = ratings * np.exp(step / damping)
            converged_steps[active] += np.abs(residual).max(axis=1) <= GOAL_RESIDUAL
        raise ArithmeticError(
            f"the ratings did not settle in {MAX_NEWTON_STEPS} Newton steps"
        )

    def shared_links(self) -> pa.RecordBatch:
        """Return the Schur complement: shared-variable couplings, direct or via local variables."""
        weights, is_local = self._weights, self._is_own
        exposure = _weighted_rating_sums(weights, self._ratings)
        shared_first = np.argsort(is_local, axis=1)[:, : (~is_local).sum(axis=1).max()]
        coupling = (
            np.take_along_axis(weights, shared_first[:, None, :], axis=2)
            * is_local[..., None]
        )
        matrix = _build_local_matrix(
            weights, (PRIOR_GOALS + exposure) / self._ratings, is_local
        )
        indirect = coupling.mT @ np.linalg.solve(matrix, coupling)
        is_shared = ~np.take_along_axis(is_local, shared_first, axis=1)
        block, row, column = np.nonzero(is_shared[:, :, None] & is_shared[:, None, :])
        var_idx = shared_first[block, row]
        other_idx = shared_first[block, column]
        weight = weights[block, var_idx, other_idx] - indirect[block, row, column]
        links = {
            "season": self._seasons.take(block),
            "unknown": self._names(block, var_idx),
            "other": self._names(block, other_idx),
            "weight": weight,
            "rating": self._ratings[block, var_idx],
            "goals": self._goals[block, var_idx],
            "exposure": exposure[block, var_idx],
        }
        return pa.record_batch(links).filter(
            pa.array((var_idx == other_idx) | (weight != 0))
        )

    def team_ratings(self) -> pa.RecordBatch:
        """Return one row of ratings and totals per block and team."""
        n = self._n
        return pa.record_batch(
            {
                "season": self._seasons.take(np.arange(len(self._teams)) // n),
                "team": self._teams,
                "n_matches": self._n_matches.ravel(),
                "gf": self._goals[:, :n].ravel(),
                "ga": self._goals[:, n:].ravel(),
                "attack": self._ratings[:, :n].ravel(),
                "defence": self._ratings[:, n:].ravel(),
            }
        )

    def _names(self, block: np.ndarray, var_idx: np.ndarray) -> pa.Array:
        teams = self._teams.take(block * self._n + var_idx % self._n)
        roles = pa.array([ATTACK, DEFENCE], teams.type).take(var_idx // self._n)
        return pc.binary_join_element_wise(roles, teams, pa.scalar("", teams.type))


def _solve_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["teams"]).to_numpy()
        for size in np.unique(sizes).tolist():
            indices = np.flatnonzero(sizes == size)
            for start in range(0, len(indices), _BLOCKS_PER_BATCH):
                block_batch = _BlockBatch(
                    batch.take(indices[start : start + _BLOCKS_PER_BATCH]), size
                )
                block_batch.solve()
                yield block_batch


def _entries(list_array: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into parent row indices and one NumPy array per field."""
    entries = list_array.flatten()
    fields = {
        field.name: entries.field(field.name).to_numpy() for field in entries.type
    }
    return pc.list_parent_indices(list_array).to_numpy(), fields


def _weighted_rating_sums(weights: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    return (weights @ ratings[..., None])[..., 0]


def _build_local_matrix(
    weights: np.ndarray, diagonal: np.ndarray, is_local: np.ndarray
) -> np.ndarray:
    matrix = weights * (is_local[:, :, None] & is_local[:, None, :])
    diag_idx = np.arange(diagonal.shape[1])
    matrix[:, diag_idx, diag_idx] = diagonal
    return matrix
