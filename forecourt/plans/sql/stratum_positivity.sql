SELECT confounder, stratum, count(*) AS n, sum(not_private)::BIGINT AS n_dealer,
    n_dealer / n AS dealer_share, 20 * n_dealer < n OR 20 * n_dealer > 19 * n AS violated
FROM (
    UNPIVOT (
        SELECT not_private, marca, modelo, anio::VARCHAR AS anio, combustible, transmision, region
        FROM $ads_with_seller)
    ON COLUMNS(* EXCLUDE (not_private)) INTO NAME confounder VALUE stratum
)
GROUP BY confounder, stratum
