SELECT *
FROM casino_kpi
QUALIFY 1 = row_number() OVER (
    PARTITION BY summary_date, profile_id, game_name
    ORDER BY loaded_at DESC, free_bet_qty DESC NULLS LAST, total_bet_qty DESC NULLS LAST,
             total_bet_amt DESC NULLS LAST, total_payout DESC NULLS LAST,
             withheld_tax_amt DESC NULLS LAST, cancelled_bet_amt DESC NULLS LAST,
             ggr DESC NULLS LAST
)
