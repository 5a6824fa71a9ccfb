"""Brute-force pandas reference implementations of the models and ratings."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd

CLASSES = np.array(["A", "D", "H"])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def one_hot(labels) -> np.ndarray:
    return np.asarray(labels)[:, None] == CLASSES


def compute_log_losses(labels, probabilities: np.ndarray) -> np.ndarray:
    return -np.log(np.clip(probabilities[one_hot(labels)], 2.0**-52, 1 - 2.0**-52))


def compute_metrics(labels, probabilities: np.ndarray) -> dict[str, float]:
    y_true = one_hot(labels)
    y_pred = one_hot(CLASSES[probabilities.argmax(axis=1)])
    tp = (y_true & y_pred).sum(axis=0)
    f1_denominator = y_true.sum(axis=0) + y_pred.sum(axis=0)
    return {
        "accuracy": tp.sum() / len(y_true),
        "f1_macro": np.mean(
            2 * tp[f1_denominator > 0] / f1_denominator[f1_denominator > 0]
        ),
        "log_loss": compute_log_losses(labels, probabilities).mean(),
    }


def compute_roc_auc_and_ap(
    is_positive: np.ndarray, scores: np.ndarray
) -> tuple[float, float]:
    """Compute ROC AUC and average precision by counting the scores below each positive score."""
    positives = np.sort(scores[is_positive])
    negatives = np.sort(scores[~is_positive])
    n_below, n_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    tp = len(positives) - np.searchsorted(positives, positives)
    precision = tp / (tp + len(negatives) - n_below)
    return (n_below + n_at_or_below).mean() / 2 / len(negatives), precision.mean()


def score_with_saved_model(model: pd.Series, df: pd.DataFrame) -> np.ndarray:
    """Compute class logits using one row of the saved models table."""
    logits = np.tile(model.intercepts, (len(df), 1))
    for term in model.features:
        scaled = (df[term["feature"]].fillna(term["median"]) - term["mean"]) / term[
            "deviation"
        ]
        logits += np.outer(scaled, term["weights"])
    return logits


@dataclass
class Logreg:
    """L2-regularised logistic regression, fit to convergence. ``weights[0]`` holds the intercepts."""

    median: pd.Series
    mean: pd.Series
    deviation: pd.Series
    weights: np.ndarray

    @classmethod
    def fit(
        cls, train_df: pd.DataFrame, features, c: float = 1.0, balanced: bool = False
    ) -> "Logreg":
        median = train_df[list(features)].dropna(axis="columns", how="all").median()
        imputed_df = train_df[median.index].fillna(median)
        weights = np.zeros((len(median) + 1, 3))
        model = cls(
            median, imputed_df.mean(), imputed_df.std(ddof=0).replace(0, 1), weights
        )
        x = model.design(train_df)
        y = one_hot(train_df.ftr)
        sample_weights = (
            y @ (len(y) / (3 * y.sum(axis=0))) if balanced else np.ones(len(y))
        )
        ridge = np.diag([0.0] + [1 / c] * len(median))
        for _ in range(200):
            p = softmax(x @ weights)
            gradient = x.T @ (sample_weights[:, None] * (p - y)) + ridge @ weights
            if abs(gradient).max() < 1e-10 * len(y):
                weights[0] -= weights[0].mean()
                return model
            blocks = [
                [
                    x.T * (sample_weights * p[:, a] * ((a == b) - p[:, b])) @ x
                    for b in range(3)
                ]
                for a in range(3)
            ]
            hessian = np.block(blocks) + np.kron(np.eye(3), ridge)
            step = np.linalg.lstsq(hessian, gradient.T.ravel(), rcond=1e-12)[0]
            weights -= step.reshape(3, -1).T / max(1, 4 * abs(step).max())
        raise ArithmeticError("no convergence")

    def design(self, df: pd.DataFrame) -> np.ndarray:
        scaled = (
            df[self.median.index].fillna(self.median) - self.mean
        ) / self.deviation
        return np.column_stack([np.ones(len(df)), scaled.to_numpy(float)])

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return softmax(self.design(df) @ self.weights)

    def measure(self, df: pd.DataFrame) -> dict[str, float]:
        return compute_metrics(df.ftr, self.predict(df))


def last_season_split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_test = df.season == df.season.max()
    return df[~is_test], df[is_test]


def fit_temperature(labels, logits: np.ndarray) -> float:
    """Fit the softmax temperature by bisection on the sign of the log-loss gradient."""
    true_class_logits = logits[one_hot(labels)]
    low, high = 0.05, 20.0
    for _ in range(30):
        mid = (low * high) ** 0.5
        is_overconfident = (
            softmax(logits / mid) * logits
        ).sum() > true_class_logits.sum()
        low, high = (mid, high) if is_overconfident else (low, mid)
    return low


def compute_elo_ratings(games: pd.DataFrame) -> dict[int, tuple[float, float, float]]:
    ratings = defaultdict(lambda: 1500.0)
    pre_match_ratings = {}
    for _, month_games in games.groupby(
        games.match_date.map(lambda date: 12 * date.year + date.month)
    ):
        residuals, games_played = Counter(), Counter()
        for game in month_games.itertuples():
            home = ratings[game.home_team]
            away = ratings[game.away_team]
            expected = 1 / (1 + 10 ** ((away - home - 60) / 400))
            pre_match_ratings[game.row_id] = home, away, expected
            score = {"H": 1, "D": 0.5, "A": 0}[game.ftr]
            residuals.update(
                {game.home_team: score - expected, game.away_team: expected - score}
            )
            games_played.update([game.home_team, game.away_team])
        for team, count in games_played.items():
            ratings[team] += min(20, 700 / count) * residuals[team]
    return pre_match_ratings


def compute_colley_ratings(games: pd.DataFrame) -> pd.Series:
    """Compute one season's Colley ratings by solving a dense linear system."""
    codes, teams = pd.factorize(pd.concat([games.home_team, games.away_team]))
    matrix = 2 * np.eye(len(teams))
    rhs = np.ones(len(teams))
    for home, away, result in zip(*codes.reshape(2, -1), games.ftr, strict=True):
        matrix[[home, away, home, away], [home, away, away, home]] += [1, 1, -1, -1]
        rhs[[home, away]] += {"H": [0.5, -0.5], "D": [0, 0], "A": [-0.5, 0.5]}[result]
    return pd.Series(np.linalg.solve(matrix, rhs), teams)


def compute_attack_defence_ratings(games: pd.DataFrame) -> pd.DataFrame:
    """Compute one season's ratings by alternating attack and defence updates until convergence."""
    team_idx, teams = pd.factorize(pd.concat([games.home_team, games.away_team]))
    opponent_idx = np.roll(team_idx, len(games))
    goals = np.concatenate([games.fthg, games.ftag])
    base_rate = np.repeat([games.fthg.mean(), games.ftag.mean()], len(games))
    scored = 5 + np.bincount(team_idx, goals)
    conceded = 5 + np.bincount(opponent_idx, goals)
    defence, prev_defence = np.ones(len(teams)), 0
    while abs(defence - prev_defence).max() > 1e-10:
        attack = scored / (5 + np.bincount(team_idx, base_rate * defence[opponent_idx]))
        defence, prev_defence = (
            conceded / (5 + np.bincount(opponent_idx, base_rate * attack[team_idx])),
            defence,
        )
    return pd.DataFrame({"attack": attack, "defence": defence}, teams)


def compute_poisson_probabilities(
    home_rate: float, away_rate: float
) -> tuple[float, float, float]:
    """Return away win, draw and home win probabilities, summed over scorelines up to 99-99."""
    goals = range(100)
    goal_pmfs = (
        [math.exp(-mean) * mean**n / math.factorial(n) for n in goals]
        for mean in (home_rate, away_rate)
    )
    joint_pmf = np.outer(*goal_pmfs)
    return np.triu(joint_pmf, 1).sum(), joint_pmf.trace(), np.tril(joint_pmf, -1).sum()
