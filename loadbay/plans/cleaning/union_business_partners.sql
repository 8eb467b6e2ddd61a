SELECT 'customer' AS partner_type, c_custkey AS partner_id, c_name AS name,
    c_nationkey AS nation_key, c_acctbal AS balance, c_mktsegment AS segment
FROM customer
UNION ALL
SELECT 'supplier', s_suppkey, s_name, s_nationkey, s_acctbal, NULL FROM supplier
