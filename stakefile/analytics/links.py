"""Group players who are linked, directly or transitively, by shared phone numbers."""

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.components import connected_components
from stakefile.operators.grouping import union_all
from stakefile.operators.joins import lookup_join
from stakefile.runtime import checkpoint_to_storage

_MSISDN_DIGITS = "trim(LEADING '0' FROM regexp_replace(msisdn, '[^0-9]+', ''))"
# Nine zeros after the dialling code are the placeholder for an unknown number.
_IS_VALID_MSISDN = "length(digits) >= 9 AND NOT endswith(digits, '000000000')"


def linked_players(player_profile: DataFrame) -> DataFrame:
    """Return every player with their group's minimum id, size and count of valid phone numbers.

    Each number is represented by its `hub`, the minimum id of the players who use it, and a
    player's `home` is the minimum of their hubs. Only players with multiple hubs add edges, so the
    connected-components graph stays small even when a large share of players use the same number.
    """
    player_phones_df = checkpoint_to_storage(
        player_profile.filter("profile_id IS NOT NULL")
        .selectExpr("profile_id", f"{_MSISDN_DIGITS} AS digits")
        .selectExpr("profile_id", f"IF({_IS_VALID_MSISDN}, digits, NULL) AS number")
    )
    valid_phones_df = player_phones_df.filter("number IS NOT NULL")
    hubs_df = valid_phones_df.groupBy("number").agg(
        *to_aliased_columns(hub="min(profile_id)", holders="count(*)")
    )
    shared_phones_df = checkpoint_to_storage(
        lookup_join(valid_phones_df, hubs_df.filter("holders > 1"), "number").filter(
            "hub IS NOT NULL"
        )
    )
    # Attribute each phone number to its hub so that it is counted only once.
    players_df = checkpoint_to_storage(
        union_all(
            player_phones_df,
            shared_phones_df,
            hubs_df.selectExpr("hub AS profile_id", "true AS is_hub"),
        )
        .groupBy("profile_id")
        .agg(
            *to_aliased_columns(
                home="coalesce(min(hub), profile_id)", own_numbers="count(is_hub)"
            )
        )
    )
    edges_df = lookup_join(shared_phones_df, players_df, "profile_id").selectExpr(
        "hub AS a", "home AS b"
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "home")
    player_components_df = checkpoint_to_storage(
        lookup_join(players_df, components_df, "home").selectExpr(
            "profile_id", "own_numbers", "coalesce(component, home) AS component"
        )
    )
    group_stats_df = player_components_df.groupBy("component").agg(
        *to_aliased_columns(
            group_id="min(profile_id)",
            group_size="count(*)",
            number_cnt="sum(own_numbers)",
        )
    )
    return lookup_join(player_components_df, group_stats_df, "component").drop(
        "own_numbers", "component"
    )
