"""Player phone number history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.running import assign_large_group_blocks
from stakefile.operators.skew import find_large_groups

SCHEMA = """
    profile_id bigint, version_no bigint, msisdn string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean
"""


def build_phone_history(player_profile: DataFrame) -> DataFrame:
    """Collapse each player's consecutive rows with the same number into one version, in load order.

    A shared ID can be heavily skewed, so no window spans all of its rows. Changes are detected
    within time blocks, and block boundaries are then resolved from one summary row per block.
    """
    large_groups = find_large_groups(player_profile, ["profile_id"])
    deduplicated = (
        player_profile.filter("profile_id IS NOT NULL")
        .groupBy("profile_id", "loaded_at")
        .agg(*to_aliased_columns(msisdn="max(msisdn)"))
    )
    block_window = "OVER (PARTITION BY profile_id, block ORDER BY loaded_at)"
    # Keep each block's first row for now: whether it is a change depends on the previous block.
    version_starts = (
        assign_large_group_blocks(
            deduplicated, large_groups, ["profile_id", "loaded_at"]
        )
        .fillna(0, "block")
        .select("*", *to_aliased_columns(before=f"lag(struct(msisdn)) {block_window}"))
        .filter("before IS NULL OR NOT before.msisdn <=> msisdn")
        .select("*", *to_aliased_columns(place=f"row_number() {block_window}"))
        .select("*", *to_aliased_columns(next_at=f"lead(loaded_at) {block_window}"))
    )
    return (
        version_starts.join(
            _resolve_block_boundaries(version_starts), ["profile_id", "block"]
        )
        .filter("place > carried_over")
        .selectExpr(
            "profile_id",
            "earlier_versions + place - carried_over AS version_no",
            "msisdn",
            "loaded_at AS valid_from",
            "coalesce(next_at, later_start) AS valid_to",
            "next_at IS NULL AND later_start IS NULL AS is_current",
        )
    )


def _resolve_block_boundaries(version_starts: DataFrame) -> DataFrame:
    """Return each block's count of earlier versions and the first version start in later blocks.

    `carried_over` is 1 if the block's first row continues the previous block's last version.
    """
    window_spec = "PARTITION BY profile_id ORDER BY block"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        version_starts.groupBy("profile_id", "block")
        .agg(
            *to_aliased_columns(
                start_cnt="count(*)",
                first_at="min(loaded_at)",
                second_at="min(next_at)",
                opens_with="min_by(struct(msisdn), place)",
                closes_with="max_by(struct(msisdn), place)",
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                carried_over=f"int(lag(closes_with) OVER ({window_spec}) <=> opens_with)"
            ),
        )
        .selectExpr(
            "profile_id",
            "block",
            "carried_over",
            f"coalesce(sum(start_cnt - carried_over) OVER ({window_spec} {preceding_frame}), 0)"
            " AS earlier_versions",
            f"min(IF(carried_over = 1, second_at, first_at)) OVER ({window_spec} DESC {preceding_frame})"
            " AS later_start",
        )
    )
