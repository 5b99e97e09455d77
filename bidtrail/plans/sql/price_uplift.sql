WITH histories AS (
    SELECT lot_id, month, hammer_price, opening_price,
           list({ts: ts, amount: amount, who: user_source, won: winning_sign = 'win'}
                ORDER BY ts NULLS FIRST, amount NULLS FIRST, ledger_bid_id NULLS FIRST, user_source NULLS FIRST)
               AS bids
    FROM lot_outcomes GROUP BY ALL
), partnered AS (
    SELECT *, [b FOR b IN bids IF b.who = 'partner'] AS theirs FROM histories
), facts AS (
    SELECT *, bids[1].who AS opener, ([b FOR b IN bids IF b.won])[-1].who AS winner,
           list_max([b.amount FOR b IN bids IF b.ts < theirs[1].ts AND b.amount < theirs[1].amount]) AS topped,
           list_max([b.amount FOR b IN theirs IF b.amount <= hammer_price]) AS best
    FROM partnered
)
SELECT lot_id, month, hammer_price, opening_price, (len(theirs) > 0)::INT AS has_partner,
       if(opener = 'partner' OR topped IS NULL, opening_price, topped) AS baseline_price,
       best AS partner_final_bid, best - baseline_price AS uplift,
       if(winner = 'partner', 1, 0) AS is_partner_win, winner AS user_source,
       price_tier, tier_order, tier_range, opener AS first_bid_source,
       CASE WHEN len(theirs) = 0 THEN 'no_partner_bid' WHEN best IS NULL THEN 'none_valid'
            WHEN opener = 'partner' THEN 'partner_first' WHEN topped IS NOT NULL THEN 'prior_bid'
            ELSE 'opening_price' END AS calculation_method
FROM facts JOIN price_tiers USING (lot_id)
