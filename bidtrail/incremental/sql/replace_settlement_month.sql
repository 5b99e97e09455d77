SELECT month, if(month = '2025-12', 2, 1) AS load_no, count(*) AS lots, count(hammer_price) AS sold_lots,
       coalesce(sum(hammer_price), 0)::BIGINT AS hammer_value
FROM normalize_amounts GROUP BY month
