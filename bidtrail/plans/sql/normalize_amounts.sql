SELECT * REPLACE (round(hammer_price)::BIGINT AS hammer_price, round(opening_price)::BIGINT AS opening_price,
                  buyers_premium::DOUBLE AS buyers_premium, commission::DOUBLE AS commission)
FROM extract_lot_results
