SELECT n_name AS nation, year(o_orderdate)::INT AS order_year, count(*) AS line_count,
    sum(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12, 2))
        * (1 - TRY_CAST(l_discount::VARCHAR AS DECIMAL(4, 2))))::DECIMAL(20, 4) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY 1, 2
