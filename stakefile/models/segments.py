"""Player segmentation using k-means on log-transformed stake, deposit and withdrawal totals.

MLlib's k-means initialization samples per partition, so its result depends on the data layout.
This implementation samples initial centroids deterministically by hashing player IDs, then
iterates over all players until convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns, sum_amount
from stakefile.operators.grouping import union_all
from stakefile.runtime import checkpoint_to_storage

# Maps each total to the source column that it sums.
TOTAL_COLUMNS = {
    "casino_stake_amt": "total_bet_amt",
    "sports_stake_amt": "total_to",
    "deposit_amt": "deposit_amt",
    "withdrawal_amt": "withdrawal_amt",
}

_FEATURES = {
    f"log_{name}": f"log1p(greatest(double({name}), 0))" for name in TOTAL_COLUMNS
}
# Round to 12 decimals to mask floating-point noise from summation order.
_CENTROID_SQL = (
    f"array({', '.join(f'round(avg({feature}), 12)' for feature in _FEATURES)})"
)
# Each initial centroid after the first is the best of this many sampled candidates.
_NUM_INIT_CANDIDATES = 6
# K-means has converged once another iteration would reassign at most this fraction of players.
_SETTLED_SHARE, _MAX_PASSES = 0.01, 50


def compute_player_totals(
    casino_kpi: DataFrame, sports_kpi: DataFrame, cashier: DataFrame
) -> DataFrame:
    return (
        union_all(casino_kpi, sports_kpi, cashier)
        .filter("profile_id IS NOT NULL")
        .groupBy("profile_id")
        .agg(
            *to_aliased_columns(
                **{name: sum_amount(column) for name, column in TOTAL_COLUMNS.items()}
            )
        )
    )


def with_segments(totals: DataFrame, num_segments: int) -> DataFrame:
    """Add `segment`, numbered from 1 by descending size, with ties broken by smallest player ID."""
    players = checkpoint_to_storage(
        totals.select("*", *to_aliased_columns(**_FEATURES))
    )
    centroids = _init_centroids(players, num_segments)
    if not centroids:
        return players.selectExpr(*totals.columns, "1 AS segment")
    centroids, clusters = _run_kmeans(players, centroids, len(centroids))
    ranked = sorted(clusters, key=lambda cluster: (-cluster.size, cluster.first_id))
    when_clauses = " ".join(
        f"WHEN {cluster.centre} THEN {n}" for n, cluster in enumerate(ranked, start=1)
    )
    return players.selectExpr(
        *totals.columns,
        f"CASE {_nearest_centroid_sql(centroids)} {when_clauses} END AS segment",
    )


def _init_centroids(players: DataFrame, num_segments: int) -> list[list[float]]:
    """Initialize centroids with greedy k-means++, stopping early if every player is at a centroid.

    Candidates are sampled with probability proportional to their squared distance from the nearest
    centroid. Sampling takes the minimum of hash-derived exponential keys, which aggregates map-side.
    """
    centroids: list[list[float]] = []
    while len(centroids) < num_segments:
        min_sq_distance = (
            f"array_min({_squared_distances_sql(centroids)})" if centroids else "1D"
        )
        eligible = players.selectExpr("*", f"{min_sq_distance} AS gap").filter(
            "gap > 0"
        )
        uniform = f"(pmod(xxhash64(profile_id, {len(centroids)}, draw), {2**52}) + 0.5D) / {2**52}"
        sampled = (
            eligible.selectExpr(
                "*",
                f"explode(sequence(1, {_NUM_INIT_CANDIDATES if centroids else 1})) AS draw",
            )
            .groupBy("draw")
            .agg(
                *to_aliased_columns(
                    **{
                        feature: f"min_by({feature}, -ln({uniform}) / gap)"
                        for feature in _FEATURES
                    }
                )
            )
        )
        candidates = [list(point) for _, *point in sorted(sampled.collect())]
        if not candidates:
            break
        cost_exprs = (
            f"float(sum(least(gap, {_squared_distances_sql([point])}[0])))"
            for point in candidates
        )
        centroids.append(
            min(zip(eligible.selectExpr(*cost_exprs).first(), candidates))[1]
        )
    return centroids


def _run_kmeans(
    players: DataFrame, centroids: list[list[float]], num_segments: int
) -> tuple[list[list[float]], list[Row]]:
    """Run Lloyd's algorithm, reseeding an empty cluster at the player farthest from any centroid."""
    clusters = _assign_clusters(players, centroids, centroids)
    for _ in range(_MAX_PASSES):
        new_centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < num_segments:
            distance = F.expr(f"array_min({_squared_distances_sql(new_centroids)})")
            new_centroids.append(
                list(
                    players.orderBy(distance.desc(), *_FEATURES)
                    .select(*_FEATURES)
                    .first()
                )
            )
        new_clusters = _assign_clusters(players, new_centroids, centroids)
        reassigned_fraction = sum(cluster.moved for cluster in new_clusters) / sum(
            cluster.size for cluster in new_clusters
        )
        if len(clusters) == num_segments and reassigned_fraction <= _SETTLED_SHARE:
            return centroids, clusters
        centroids, clusters = new_centroids, new_clusters
    raise RuntimeError(f"the segments have not settled after {_MAX_PASSES} passes")


def _assign_clusters(
    players: DataFrame, centroids: list[list[float]], prev_centroids: list[list[float]]
) -> list[Row]:
    """Return one summary row per non-empty cluster; `moved` counts the players reassigned to it."""
    clusters = (
        players.select(
            "*",
            *to_aliased_columns(
                centre=_nearest_centroid_sql(centroids),
                centre_before=_nearest_centroid_sql(prev_centroids),
            ),
        )
        .groupBy("centre")
        .agg(
            *to_aliased_columns(
                size="count(*)",
                first_id="min(profile_id)",
                mean=_CENTROID_SQL,
                moved="count_if(centre != centre_before)",
            )
        )
    )
    return sorted(clusters.collect())


def _nearest_centroid_sql(centroids: list[list[float]]) -> str:
    return f"array_position({_squared_distances_sql(centroids)}, array_min({_squared_distances_sql(centroids)}))"


def _squared_distances_sql(centroids: list[list[float]]) -> str:
    squared_diffs = (
        [f"pow({feature} - {value!r}D, 2)" for feature, value in zip(_FEATURES, c)]
        for c in centroids
    )
    return f"array({', '.join(' + '.join(terms) for terms in squared_diffs)})"
