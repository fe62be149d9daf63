SELECT count(*) AS n_ads,
    count(*) FILTER (precio_clp > 50000000) AS price_over_50m,
    count(*) FILTER (kilometraje = 0) AS km_zero,
    count(*) FILTER (kilometraje < 500) AS km_under_500,
    count(*) FILTER (kilometraje > 300000) AS km_over_300k,
    count(*) FILTER (kilometraje > 400000) AS km_over_400k,
    count(*) FILTER (anio < 2000) AS before_2000,
    count(*) FILTER (empresa = 'Particular') AS without_company,
    n_ads - without_company AS with_company
FROM warehouse_ads
