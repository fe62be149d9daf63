SELECT * FROM $detail_cells
