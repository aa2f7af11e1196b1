"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np

from tests.compare import sort_rows, sql_rows


def _count_votes_by_name(source_dir: str) -> Counter:
    return Counter(
        n for (n,) in sql_rows(source_dir, "SELECT participant_name FROM votes")
    )


def _get_participant_names(source_dir: str) -> list[str]:
    names = sql_rows(source_dir, "SELECT participant_name FROM participants")
    return [name for (name,) in names if name is not None]


def collated_matches(source_dir: str) -> list[tuple]:
    def normalise(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return (
            "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
            .lower()
            .rstrip(" ")
        )

    participants = [
        (normalise(name), name) for name in _get_participant_names(source_dir)
    ]
    result = []
    for voted_name, count in _count_votes_by_name(source_dir).items():
        if voted_name is not None:
            lookup_key = normalise(voted_name)
            matches = [name for key, name in participants if key == lookup_key]
            result.append(
                (
                    voted_name,
                    count,
                    len(matches),
                    matches[0] if len(matches) == 1 else None,
                )
            )
    return sort_rows(result)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def name_suggestions(source_dir: str) -> list[tuple]:
    char_counts = {name: Counter(name) for name in _get_participant_names(source_dir)}
    result = []
    for voted_name, count in _count_votes_by_name(source_dir).items():
        if voted_name is not None and voted_name not in char_counts:
            voted_chars = Counter(voted_name)
            # Each extra character costs an edit, so most names can skip the full edit distance.
            candidates = [
                name
                for name in char_counts
                if (voted_chars - char_counts[name]).total() <= 3
            ]
            distances = ((edit_distance(voted_name, name), name) for name in candidates)
            matches = (pair for pair in distances if pair[0] <= 3)
            distance, name = min(matches, default=(None, None))
            result.append((voted_name, count, name, distance))
    return sort_rows(result)


def _get_ballots_by_edition(source_dir: str) -> dict[int, list[dict[str, int]]]:
    """Return each viewer's highest score per participant, grouped by edition."""
    ballots = defaultdict(lambda: defaultdict(dict))
    for year, viewer, name, score in sql_rows(
        source_dir,
        """SELECT edition_year, viewer_id, participant_name, max(vote) FROM votes
           SEMI JOIN editions USING (edition_year) SEMI JOIN participants USING (participant_name)
           WHERE viewer_id IS NOT NULL AND vote BETWEEN 1 AND 10 GROUP BY ALL""",
    ):
        ballots[year][viewer][name] = score
    return {year: list(viewers.values()) for year, viewers in ballots.items()}


def strengths(source_dir: str) -> list[tuple]:
    result = []
    for year, ballots in _get_ballots_by_edition(source_dir).items():
        names = sorted({name for ballot in ballots for name in ballot})
        wins = np.zeros((len(names), len(names)))
        for ballot in ballots:
            for a, b in permutations(ballot, 2):
                wins[names.index(a), names.index(b)] += (
                    1 + np.sign(ballot[a] - ballot[b])
                ) / 2
        smoothed_wins = wins + 0.5 - 0.5 * np.eye(len(names))
        strength = np.ones(len(names))
        for _ in range(5000 if len(names) > 1 else 0):
            scaled_comparisons = (smoothed_wins + smoothed_wins.T) / np.add.outer(
                strength, strength
            )
            strength = smoothed_wins.sum(axis=1) / scaled_comparisons.sum(axis=1)
            strength /= strength.sum()
        result += [(year, *row) for row in zip(names, wins.sum(axis=1), strength)]
    return sort_rows(result)


def runoff_places(source_dir: str) -> list[tuple]:
    result = []
    for year, ballots in _get_ballots_by_edition(source_dir).items():
        rankings = [
            sorted(ballot, key=lambda name, scores=ballot: (-scores[name], name))
            for ballot in ballots
        ]
        remaining = {name for ranking in rankings for name in ranking}
        while remaining:
            vote_counts = Counter(
                next((n for n in ranking if n in remaining), None)
                for ranking in rankings
            )
            eliminated = min(
                sorted(remaining, reverse=True), key=vote_counts.__getitem__
            )
            result.append((year, eliminated, len(remaining), vote_counts[eliminated]))
            remaining.remove(eliminated)
    return sort_rows(result)


def components(edges) -> list[tuple]:
    """Return each node with the smallest node and the size of its connected component."""
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def voting_rings(source_dir: str) -> list[tuple]:
    voter_groups = sql_rows(
        source_dir,
        """SELECT list(DISTINCT viewer_id) FROM votes
           WHERE viewer_id IS NOT NULL AND participant_name IS NOT NULL
           GROUP BY participant_name, received_at""",
    )
    pair_counts = Counter(
        pair for (voters,) in voter_groups for pair in combinations(sorted(voters), 2)
    )
    return components(pair for pair, count in pair_counts.items() if count > 1)


def raked_weights(source_dir: str) -> list[tuple]:
    valid_viewers_sql = """(FROM viewers SEMI JOIN counties USING (county_id)
                 SEMI JOIN age_groups USING (age_group_id))"""
    population = sql_rows(
        source_dir, f"SELECT age_group_id, county_id FROM {valid_viewers_sql}"
    )
    targets = [Counter(viewer[axis] for viewer in population) for axis in (0, 1)]
    cells = sql_rows(
        source_dir,
        f"""SELECT edition_year, age_group_id, county_id, count(DISTINCT viewer_id)
            FROM votes JOIN {valid_viewers_sql} USING (viewer_id) SEMI JOIN editions USING (edition_year)
            GROUP BY ALL""",
    )
    weights = dict.fromkeys(cells, 1.0)
    for _ in range(25):
        for axis, target in enumerate(targets, start=1):
            marginals = Counter()
            for cell, weight in weights.items():
                marginals[cell[0], cell[axis]] += cell[3] * weight
            for cell in cells:
                weights[cell] *= target[cell[axis]] / marginals[cell[0], cell[axis]]
    return sort_rows((*cell, weight) for cell, weight in weights.items())
