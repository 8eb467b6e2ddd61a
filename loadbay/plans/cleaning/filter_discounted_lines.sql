SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice, l_discount, l_returnflag,
    l_shipdate
FROM lineitem
WHERE l_discount >= 0.05::DOUBLE AND NOT isnan(l_discount) AND l_quantity < 24
    AND l_returnflag IS DISTINCT FROM 'R'
