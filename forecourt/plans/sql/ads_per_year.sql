SELECT anio, count(*) AS n FROM warehouse_ads WHERE anio >= 2000 GROUP BY anio
