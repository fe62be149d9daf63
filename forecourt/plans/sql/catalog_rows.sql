SELECT c.*, b.normal AS marca_norm, b.bare AS marca_bare, m.normal AS modelo_norm
FROM $catalog_cells c
JOIN $normalized_names b ON b.original IS NOT DISTINCT FROM c.marca
JOIN $normalized_names m ON m.original IS NOT DISTINCT FROM c.modelo
