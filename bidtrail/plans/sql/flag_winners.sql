SELECT *,
       if(if(bool_or(ledger_bid_id = winning_bid_id) OVER (PARTITION BY lot_id),
             ledger_bid_id = winning_bid_id,
             amount >= hammer_price),
          'win', 'not_win') AS winning_sign
FROM attributed_bids
WHERE hammer_price IS NOT NULL
