"""Churn model: predict which active players will not play in the next four weeks.

The timeline is split into three four-week periods: `past`, `present` (ending on the cutoff date)
and `future`. A logistic regression is trained on `past` features with `present` labels, then scores
`present` features. `future` supplies only the actual outcome returned with each prediction.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.runtime import checkpoint_to_storage
from stakefile.settings import Days

PERIOD_DAYS = 28

_PERIODS = ("past", "present", "future")
_EVENT_CONDITIONS = {
    "played": "product IS NOT NULL",
    "paid": "deposit_amt > 0",
    "drew": "withdrawal_amt > 0",
}
_FEATURES = {
    "idle": f"idle_days / {PERIOD_DAYS}",
    "quiet": "log1p(quiet_days)",
    "since_first_play": f"first_play_age / {PERIOD_DAYS}",
    "play_days": "ln(bit_count(played))",
    "play_days_last_week": f"log1p(bit_count(shiftright(played, {PERIOD_DAYS - 7})))",
    "deposit_days": "log1p(bit_count(paid))",
    "withdrawal_days": "log1p(bit_count(drew))",
    # Expected visits since the last activity, given the player's own play frequency.
    "missed_visits": "log1p(quiet_days * bit_count(played) / (first_play_age - idle_days + 7))",
}
# Round weights to this many decimals to mask floating-point noise from summation order.
_DECIMALS = 6


def predict_lapse_probabilities(
    cashier: DataFrame, play: DataFrame, cutoff: date
) -> DataFrame:
    """Return `lapse_probability` and the actual `lapsed` label for players active in `present`."""
    players = checkpoint_to_storage(
        _build_activity_bitmasks(union_all(play, cashier), cutoff)
    )
    probability_sql = _fit_model(_build_examples(players, "past", outcome="present"))
    return _build_examples(players, "present", outcome="future").selectExpr(
        "profile_id", f"{probability_sql} AS lapse_probability", "lapsed"
    )


def _build_activity_bitmasks(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per player, with a bitmask of active days for each period and event type."""
    date_range = Days(
        cutoff - timedelta(2 * PERIOD_DAYS - 1), cutoff + timedelta(PERIOD_DAYS)
    )
    day_bit = f"shiftleft(1L, day_no % {PERIOD_DAYS})"
    bitmasks = {
        f"{period}_{event}": f"bit_or(IF(day_no DIV {PERIOD_DAYS} = {period_index} AND {condition}, {day_bit}, 0))"
        for period_index, period in enumerate(_PERIODS)
        for event, condition in _EVENT_CONDITIONS.items()
    }
    return (
        activity.filter("profile_id IS NOT NULL")
        .filter(date_range.cover("summary_date"))
        .selectExpr("*", f"datediff(summary_date, DATE '{date_range.first}') AS day_no")
        .groupBy("profile_id")
        .agg(*to_aliased_columns(**bitmasks))
    )


def _build_examples(players: DataFrame, period: str, outcome: str) -> DataFrame:
    """Build features for players active in `period`, labelled by whether they lapsed in `outcome`."""
    event_columns = {event: f"{period}_{event}" for event in _EVENT_CONDITIONS}
    recency_exprs = {
        "idle_days": f"{PERIOD_DAYS} - length(bin(played))",
        "quiet_days": f"{PERIOD_DAYS} - length(bin(played | paid | drew))",
        "first_play_age": f"{PERIOD_DAYS} - length(bin(played & -played))",
    }
    return (
        players.select(
            "profile_id",
            *to_aliased_columns(lapsed=f"{outcome}_played = 0", **event_columns),
        )
        .filter("played != 0")
        .select("*", *to_aliased_columns(**recency_exprs))
        .select("profile_id", "lapsed", *to_aliased_columns(**_FEATURES))
    )


def _fit_model(examples: DataFrame) -> str:
    """Fit a logistic regression and return its predicted probability as a SQL expression."""
    total_cnt, lapsed_cnt = examples.selectExpr("count(*)", "count_if(lapsed)").first()
    if lapsed_cnt in (0, total_cnt):
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        return f"double({(lapsed_cnt + 1) / (total_cnt + 2)})"
    labelled = examples.selectExpr("*", "double(lapsed) AS label")
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=5 / total_cnt, tol=0.01
    )
    model = regression.fit(assembled)
    terms = zip([model.intercept, *model.coefficients.toArray()], ["1", *_FEATURES])
    logit = " + ".join(
        f"{weight:.{_DECIMALS}f}D * {feature}" for weight, feature in terms
    )
    return f"1 / (1 + exp(-({logit})))"
