SELECT * FROM (
    SELECT tree_id, if(t.legal_status = 'DPW Maintained', t.legal_status, 'Other') AS legal_status,
           species, site_info, caretaker, planted_on, dbh,
           try_cast(replace(regexp_extract(t.plot_size, '-?(\d+(,\d+)*(\.\d+)?|\.\d+)'), ',', '')
                    AS DOUBLE) AS plot_size,
           latitude, longitude
    FROM street_trees t
)
WHERE COLUMNS(*) IS NOT NULL AND isfinite(plot_size + latitude + longitude)
