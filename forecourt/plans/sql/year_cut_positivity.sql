SELECT count(*) FILTER (anio < 2005) AS n_pre, count(*) FILTER (anio >= 2005) AS n_post,
    n_pre / nullif(count(*), 0) AS pre_share,
    avg(not_private) FILTER (anio < 2005) AS dealer_share_pre,
    avg(not_private) FILTER (anio >= 2005) AS dealer_share_post,
    if(dealer_share_pre < 0.05, 'exclude', 'keep') AS decision
FROM $ads_with_seller
