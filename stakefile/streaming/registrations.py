"""Streaming job that deduplicates registrations and adds the phone number as of their arrival."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.text import phone_prefix
from stakefile.operators.grouping import union_all
from stakefile.operators.joins import bloom_filter_rows
from stakefile.operators.running import (
    RunningAggregate,
    assign_large_group_blocks,
    with_running_aggregates,
)
from stakefile.operators.skew import find_large_groups
from stakefile.runtime import cached
from stakefile.streaming.job import StreamJob, deduplicate_stream

_REGISTRATION_KEYS = ("profile_id", "registration_date")


class Registrations(StreamJob):
    """Enrich new registrations, calling `read_profiles` per batch for the current `player_profile`."""

    sources = ("player_dim",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, read_profiles: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, root)
        self.read_profiles = read_profiles
        self.registrations = self.table(
            "registrations",
            "player_id bigint, trans_date_time timestamp_ntz, seen_at timestamp_ntz,"
            " phone_number string, phone_country string",
        )

    def transform(self, player_dim: DataFrame) -> DataFrame:
        valid_df = player_dim.dropna(subset=_REGISTRATION_KEYS)
        return deduplicate_stream(
            valid_df, _REGISTRATION_KEYS, loaded_at="min(loaded_at)"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            bloom_filter_rows(self.read_profiles(), batch_df, "profile_id")
        ) as profiles_df:
            self.registrations.append(
                _join_phone_as_of(batch_df, profiles_df), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.registrations.read()


def _join_phone_as_of(registrations_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """As-of join phones using a running max over both tables in load order, phones first on ties."""
    join_keys = ["profile_id"]
    order_by = ["loaded_at", "registration_date"]
    large_groups = find_large_groups(
        union_all(profiles_df, registrations_df), join_keys
    )
    phones_df = profiles_df.selectExpr(
        *join_keys, "loaded_at", "struct(loaded_at, msisdn) AS phone"
    )
    enriched_df = with_running_aggregates(
        assign_large_group_blocks(
            union_all(phones_df, registrations_df),
            large_groups,
            [*join_keys, *order_by],
        ),
        join_keys,
        order_by,
        latest=RunningAggregate("max", "phone"),
    )
    return enriched_df.filter("registration_date IS NOT NULL").selectExpr(
        "profile_id AS player_id",
        "registration_date AS trans_date_time",
        "loaded_at AS seen_at",
        "latest.msisdn AS phone_number",
        f"{phone_prefix('latest.msisdn')} AS phone_country",
    )
