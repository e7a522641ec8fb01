SELECT n_nationkey AS nation_n_nationkey, c_custkey AS customer_c_custkey,
    o_orderkey AS orders_o_orderkey, l_linenumber, l_partkey, l_quantity
FROM nation
JOIN customer ON c_nationkey = n_nationkey
JOIN orders ON o_custkey = c_custkey
JOIN lineitem ON l_orderkey = o_orderkey
