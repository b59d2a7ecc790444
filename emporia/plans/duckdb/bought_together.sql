WITH held AS (
    SELECT DISTINCT row_number, sku FROM (
        SELECT row_number() OVER () AS row_number, items FROM silver_orders
    ), unnest(items::VARCHAR[]) AS u(sku) WHERE sku IS NOT NULL
),
n AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n_orders
    FROM held a JOIN held b ON a.row_number = b.row_number AND a.sku < b.sku GROUP BY ALL
)
SELECT sku_a, sku_b, n_orders,
    n_orders::DOUBLE * (SELECT count(DISTINCT row_number) FROM held) / (na.n::DOUBLE * nb.n) AS lift
FROM pairs JOIN n na ON na.sku = sku_a JOIN n nb ON nb.sku = sku_b
