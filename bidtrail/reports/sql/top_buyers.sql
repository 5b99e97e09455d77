SELECT usual_source, (row_number() OVER ranking)::INT AS buyer_rank, user_id, wins, winning_value,
       sum(winning_value) OVER ranking / nullif(sum(winning_value) OVER (PARTITION BY usual_source), 0)
           AS cumulative_share
FROM bidder_profiles
WHERE wins > 0
WINDOW ranking AS (PARTITION BY usual_source ORDER BY winning_value DESC, user_id)
QUALIFY buyer_rank <= 20
