"""Audit filed reports for discrepancies. Each audit parses the report files once."""

from pyspark.sql import DataFrame

from stakefile.archive import filed
from stakefile.archive.resequence import SERIAL_BLOCK
from stakefile.functions import layout
from stakefile.functions.markup import strip_invalid_xml_chars
from stakefile.functions.sql import TOTAL_TYPE, to_money, to_aliased_columns, net_amount
from stakefile.functions.text import try_parse_amount, try_parse_integer
from stakefile.operators.grouping import union_all
from stakefile.operators.running import RunningAggregate, with_running_aggregates
from stakefile.reports import casino
from stakefile.runtime import checkpoint_to_storage
from stakefile.sources.xml_files import explode_records


def diff_refilings(archive: DataFrame) -> DataFrame:
    """Return the games each casino filing added, removed or changed since the prior readable one.

    Every file is listed twice, as the new side of its own comparison and as the old side of the
    next, so games are matched by a single aggregation instead of a full outer join.
    """
    files = checkpoint_to_storage(
        filed.readable_files(archive, [layout.CASINO], "gameSummary", filed.GAME_FIELDS)
    )
    serial_pairs = with_running_aggregates(
        files.selectExpr("report_date", "serial", SERIAL_BLOCK),
        ["report_date"],
        ["serial"],
        previous_serial=RunningAggregate("max", "serial", include_own_row=False),
    ).filter("previous_serial IS NOT NULL")
    paired_files = serial_pairs.selectExpr(
        "*", "stack(2, serial, true, previous_serial, false) AS (file, is_new)"
    ).join(files.withColumnRenamed("serial", "file"), ["report_date", "file"])

    first_record = "min(struct(record_no, stake_amt, base_win_amt))"
    return (
        explode_records(paired_files, [*serial_pairs.columns, "is_new"])
        .selectExpr(
            "* EXCEPT (stake_amt, base_win_amt)",
            *filed.amounts("stake_amt", "base_win_amt"),
        )
        .groupBy(*serial_pairs.columns, "game_name")
        .agg(
            *to_aliased_columns(
                old=f"{first_record} FILTER (WHERE NOT is_new)",
                new=f"{first_record} FILTER (WHERE is_new)",
            )
        )
        .selectExpr(
            *serial_pairs.columns,
            "game_name",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN NOT (old.stake_amt <=> new.stake_amt
                              AND old.base_win_amt <=> new.base_win_amt) THEN 'changed'
               END AS change_kind""",
            "old.stake_amt AS old_stake_amt",
            "new.stake_amt AS new_stake_amt",
            "old.base_win_amt AS old_win_amt",
            "new.base_win_amt AS new_win_amt",
        )
        .filter("change_kind IS NOT NULL")
    )


def reconcile_filed_stakes(archive: DataFrame, casino_kpi: DataFrame) -> DataFrame:
    """Reconcile per-game stakes in each day's latest casino filing with current warehouse data."""
    latest_files = filed.game_files(archive, [layout.CASINO]).filter("is_latest")
    filed_stakes = explode_records(latest_files, ["report_date"]).selectExpr(
        "report_date",
        "game_name",
        f"{to_money(try_parse_amount('stake_amt'))} AS filed_amt",
    )
    warehouse_stakes = casino.compute_totals(casino_kpi).selectExpr(
        "report_date",
        f"{strip_invalid_xml_chars('game_name')} AS game_name",
        f"{to_money('stake_amt')} AS stored_amt",
    )
    return (
        union_all(filed_stakes, warehouse_stakes)
        .groupBy(*casino.KEYS)
        .agg(
            *to_aliased_columns(
                filed_amt="sum(filed_amt)", stored_amt="sum(stored_amt)"
            )
        )
        .join(latest_files.select("report_date", "serial"), "report_date")
        .selectExpr(
            *casino.KEYS,
            "serial",
            f"CAST(filed_amt AS {TOTAL_TYPE}) AS filed_stake_amt",
            f"CAST(stored_amt AS {TOTAL_TYPE}) AS warehouse_stake_amt",
            f"{to_money(net_amount('stored_amt', 'filed_amt'))} AS difference_amt",
            """CASE WHEN filed_amt IS NULL THEN 'not_filed'
                    WHEN stored_amt IS NULL THEN 'not_in_warehouse'
                    WHEN filed_amt = stored_amt THEN 'equal'
                    ELSE 'differs' END AS status""",
        )
    )


def find_balance_discrepancies(records: DataFrame) -> DataFrame:
    """Find filed activity records whose balances do not add up or carry over from the prior day."""
    account_keys = "player_id, payment_method"
    amount_columns = "opening_balance, deposit_amt, withdrawal_amt, closing_balance"
    account_window = f"OVER (PARTITION BY {account_keys} ORDER BY report_date)"
    is_consecutive_day = f"lag(report_date) {account_window} = report_date - 1"
    expected_opening = (
        f"IF({is_consecutive_day}, lag(closing_balance) {account_window}, NULL)"
    )
    expected_closing = (
        f"try_cast(opening_balance + deposit_amt - withdrawal_amt AS {TOTAL_TYPE})"
    )
    keys = ["report_date", "player_id", "payment_method"]
    return (
        records.filter("player_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                first=f"min(struct(serial, record_no, {amount_columns}))"
            )
        )
        .selectExpr(*keys, "first.*")
        .selectExpr("*", f"{expected_opening} AS carried")
        .selectExpr(
            *keys,
            f"""stack(2, 'arithmetic', closing_balance, {expected_closing},
                         'carry_over', opening_balance, carried)
                AS (rule_name, filed_amt, expected_amt)""",
        )
        .filter("filed_amt != expected_amt")
    )


def reconcile_registration_filings(
    archive: DataFrame, player_dim: DataFrame
) -> DataFrame:
    """Reconcile expected and filed player registrations for the days that have a filing."""
    fields = {"player_id": filed.REGISTRATION_FIELDS["player_id"]}
    files = checkpoint_to_storage(
        filed.readable_files(
            archive, [layout.REGISTRATION], "playerRegistration", fields
        )
    )
    filed_players = explode_records(files, ["report_date"]).selectExpr(
        "report_date",
        f"{try_parse_integer('player_id')} AS player_id",
        "false AS is_due",
    )
    # At most one row per calendar day, so the broadcast does not grow with players or files.
    filed_days = files.select("report_date").distinct().hint("broadcast")
    expected_players = player_dim.selectExpr(
        "to_date(registration_date) AS report_date",
        "profile_id AS player_id",
        "true AS is_due",
    ).join(filed_days, "report_date", "left_semi")
    return (
        union_all(filed_players, expected_players)
        .filter("player_id IS NOT NULL")
        .groupBy("report_date", "player_id")
        .agg(
            *to_aliased_columns(
                is_due="bool_or(is_due)", filed_cnt="count_if(NOT is_due)"
            )
        )
        .selectExpr(
            "report_date",
            "player_id",
            """CASE WHEN filed_cnt = 0 THEN 'unfiled'
                    WHEN NOT is_due THEN 'unexpected'
                    WHEN filed_cnt > 1 THEN 'repeated'
                    ELSE 'ok' END AS status""",
            "filed_cnt",
            "min(IF(filed_cnt > 0, report_date, NULL)) OVER (PARTITION BY player_id)"
            " AS first_filed_date",
        )
    )
