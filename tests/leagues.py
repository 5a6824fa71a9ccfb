"""Synthetic leagues with random scores."""

import random
from itertools import permutations

from tests.tables import match


def generate_played_match(
    rng: random.Random, league: str | None, home: str, away: str
) -> tuple:
    score = rng.randrange(4), rng.randrange(3), rng.choice("HHDA")
    return match("9/9/24", home, away, *score, league=league)


def generate_disjoint_leagues(n_leagues: int = 3, n_teams: int = 8) -> list[tuple]:
    rng = random.Random(1)
    return [
        generate_played_match(
            rng, f"L{league}", f"Club {league}-{home}", f"Club {league}-{away}"
        )
        for league in range(n_leagues)
        for home, away in permutations(range(n_teams), 2)
    ]


def generate_connected_leagues() -> list[tuple]:
    """Generate leagues linked by a shared away team and a cup, plus many null-league matches."""
    rng = random.Random(2)
    guest_matches = [
        generate_played_match(rng, f"L{n % 3}", f"Club {n % 3}-{n}", "Guest")
        for n in range(8)
    ]
    cup_matches = [
        generate_played_match(rng, "CUP", "Club 0-0", "Club 1-0"),
        generate_played_match(rng, "CUP", "Guest", "Club 0-0"),
    ]
    null_league_matches = [
        generate_played_match(rng, None, f"Loose {n}", "Guest") for n in range(60)
    ]
    return (
        generate_disjoint_leagues() + guest_matches + cup_matches + null_league_matches
    )
