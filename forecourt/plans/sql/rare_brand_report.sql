SELECT marca, count(*) AS n, n < 30 AS rare, if(n < 30, 'Otra', marca) AS marca_final
FROM $judged_records
WHERE failed_step IS NULL
GROUP BY marca
