SELECT line_no, id,
    if(COLUMNS(* EXCLUDE (line_no, id)) IN (SELECT marker FROM $missing_markers),
       NULL, COLUMNS(* EXCLUDE (line_no, id)))
FROM detail_raw
