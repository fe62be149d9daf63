SELECT line_no, id, destacado,
    if(COLUMNS(* EXCLUDE (line_no, id, destacado)) IN (SELECT marker FROM $missing_markers),
       NULL, COLUMNS(* EXCLUDE (line_no, id, destacado)))
FROM listing_raw
