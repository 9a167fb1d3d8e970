"""Writers: raw JSON snapshots, typed tables (append, replace, versioned), object tables, CSV reports."""
