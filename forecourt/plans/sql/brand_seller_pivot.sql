SELECT marca, (row_number() OVER (ORDER BY count(*) DESC, marca))::INT AS place,
    count(*) FILTER (not_private = 1) AS n_dealer, count(*) FILTER (not_private = 0) AS n_private,
    count(*) AS n_total
FROM $ads_with_seller
GROUP BY marca
QUALIFY place <= 15
