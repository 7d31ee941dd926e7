WITH mapped AS (
    SELECT year(o_orderdate)::INT AS order_year, r_name AS region_name,
           if(o_orderpriority IN ('1-URGENT', '2-HIGH'), o_orderpriority, NULL) AS promotion_code,
           try_cast(trunc(l_quantity) AS INT)
               * try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 2))::DECIMAL(28, 2) AS gross,
           try_cast(gross * try_cast(l_discount::VARCHAR AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) AS discount,
           gross - discount AS net
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN part ON p_partkey = l_partkey JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey)
SELECT order_year, region_name, promotion_code, coalesce(discount > 0, false) AS has_discount,
       count(*) AS fact_count, $gross_total AS gross_amount, $net_total AS net_amount
FROM mapped WHERE order_year BETWEEN 1995 AND 1999 GROUP BY ALL
