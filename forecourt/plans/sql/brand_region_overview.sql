SELECT marca, region, count(*) AS n_ads, avg(known_not_private) AS dealer_share,
    median(precio_clp::DOUBLE) AS median_price
FROM $ads_with_seller
GROUP BY marca, region
