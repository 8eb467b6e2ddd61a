SELECT *, year(o_orderdate)::INT AS order_year FROM orders
