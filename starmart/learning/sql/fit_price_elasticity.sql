WITH points AS (
    SELECT product_id, product_category, ln(net::DOUBLE / quantity) AS x, ln(quantity) AS y
    FROM $sales JOIN src_product USING (product_id) WHERE quantity > 0 AND net > 0),
centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY product_id) AS dx, y - avg(y) OVER (PARTITION BY product_id) AS dy
    FROM points)
SELECT product_category, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
       if(sum(dx * dx) < 0.000001, NULL, sum(dx * dy) / sum(dx * dx)) AS elasticity
FROM centred GROUP BY product_category HAVING sale_count >= 30
