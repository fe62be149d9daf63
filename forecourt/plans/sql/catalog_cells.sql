SELECT * REPLACE (
    if(isnan(puertas), NULL, puertas) AS puertas,
    if(isnan(cilindrada_cc), NULL, cilindrada_cc) AS cilindrada_cc,
    if(isnan(potencia_hp), NULL, potencia_hp) AS potencia_hp
)
FROM spec_catalog
