SELECT row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey)::INT AS place,
    o_orderkey, o_custkey, o_totalprice, o_orderdate
FROM orders
WHERE isfinite(o_totalprice)
QUALIFY place <= 100
