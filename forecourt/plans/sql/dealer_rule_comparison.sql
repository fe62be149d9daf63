SELECT seller_type, count(*) AS n, not_private, known_not_private, professional,
    not_private = known_not_private AND not_private = professional AS rules_agree
FROM $ads_with_seller
GROUP BY ALL
